"""Quality rules: repetition counts and tokeniser fertility with rejection bands per language.

A public byte-fallback vocabulary was made for natural text. Text it cuts into
unusually short or long pieces, spells out byte by byte, or covers with few
different tokens is rarely prose. What is usual differs by language, so each
measure has a band around its language's middle half, learnt from all
documents that pass the plain rules.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, stored, with_computed
from farelane.llm.pieces import fallback_encoder, tokenizer_path
from farelane.llm.words import covered, window_hashes, word_hashes, words_of

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Byte tokens of the sentencepiece vocabulary follow its three special tokens.
BYTE_TOKENS = (3, 259)
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
#: A band reaches this many interquartile ranges beyond the quartiles, and at least LEAST_MARGIN.
BAND_WIDTH = 2.0
LEAST_MARGIN = {"chars_per_token": 0.2, "fallback_share": 0.05, "token_entropy": 0.03}
#: Short texts vary more: five standard errors of a mean over the text's tokens are added.
NOISE = {"chars_per_token": 6.5, "fallback_share": 0.5, "token_entropy": 0.0}

COUNTS = "n_tokens long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    repeated = 0
    order = np.sort(windows)
    if len(twice := order[1:][order[1:] == order[:-1]]):
        repeated = int(covered(np.isin(windows, twice), REPEAT_WINDOW, len(words)).sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def fertility(text: str | None, ids: np.ndarray, block: int = 256) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and token entropy of one text.

    Entropy is taken over blocks of tokens and divided by the most that a block
    of that length can have, so that short and long texts compare; 0 without tokens.
    """
    if not len(ids):
        return 0.0, 0.0, 0.0
    ids = ids.astype(np.int64)
    at = np.arange(len(ids)) // block
    pairs, counts = np.unique(at * (int(ids.max()) + 1) + ids, return_counts=True)
    of = pairs // (int(ids.max()) + 1)
    sizes = np.bincount(at)
    bits = np.log2(sizes) - np.bincount(of, counts * np.log2(counts)) / sizes
    entropy = float((bits * sizes).sum() / np.maximum(np.log2(sizes) * sizes, 1e-9).sum()) if len(ids) > 1 else 0.0
    low, high = BYTE_TOKENS
    return len(text) / len(ids), float(((ids >= low) & (ids < high)).mean()), entropy


def measure(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and lang of each document with its counts and fertility measures."""

    def compute(batch):
        texts = batch.column("text").to_pylist()
        encoder = fallback_encoder(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
        ids = [np.frombuffer(x, encoder.dtype) for x in encoder.encode_texts(texts)]
        return [list(map(len, ids)), *zip(*map(text_counts, texts), strict=True), *zip(*map(fertility, texts, ids), strict=True)]

    columns = COUNTS + "".join(f", {m} double" for m in MEASURES)
    return with_computed(docs.select("doc_id", "lang", "text"), columns, compute)


def judge(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document with its counts, measures, ``base_failed`` and ``kept``.

    A null or empty text fails the plain rules. A null language is a language of
    its own. Repeated rows are judged each for itself; other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = stored(measure(docs, tokenizer_dir).withColumn("base_failed", failed)
                  .withColumn("lang", F.coalesce("lang", F.lit(""))), "quality")
    quartiles = rows.where(~F.col("base_failed")).groupBy("lang").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_usual") for m in MEASURES])

    def within(m: str):
        low, high = F.col(f"{m}_usual")[0], F.col(f"{m}_usual")[1]
        margin = (F.greatest(BAND_WIDTH * (high - low), F.lit(LEAST_MARGIN[m]))
                  + NOISE[m] / F.sqrt(F.greatest("n_tokens", F.lit(1))))
        above_low = F.col(m) >= low - margin
        # Varied wording is no fault: entropy has no upper limit.
        return above_low if m == "token_entropy" else above_low & (F.col(m) <= high + margin)

    usual = reduce(lambda a, b: a & b, map(within, MEASURES))
    return (rows.join(quartiles, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
            .drop(*[f"{m}_usual" for m in MEASURES]))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind each verdict."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
