"""Encoding with merge-type sentencepiece vocabularies.

The pairs of neighbouring symbols that form a vocabulary entry wait in an
agenda, best score first and leftmost among equals. Each merge takes its pair
out and enters those that the new symbol forms with its neighbours, so a word
of n characters takes n log n steps. The library normalises texts and decodes
ids. It also encodes every new word once more, in the same Arrow batch, which
refuses vocabularies whose scores don't stand for an order of merges.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, with_computed
from farelane.llm.pieces import PieceEncoder, tokenizer_path

MODEL = "piece_bpe_32k.model"
#: Stands for a space in normalised texts and in the vocabulary.
SPACE = "▁"
#: Ways to cut a text that look at the two characters beside a cut only, finest first: before and after letters, digits
#: and line breaks, or before spaces alone. Superscript two counts as punctuation, as a common vocabulary joins the two.
CUTS = (f"{SPACE}*[^\\W\\d_²]+|{SPACE}*\\d|{SPACE}*(?:[^\\w{SPACE}\n]|[_²])+|\n|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class MergeVocabulary:
    """The entries of a sentencepiece model with their scores."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.costs = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.of_byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # No merge reaches over a cut if none would cut an entry.
        self.parts = next((cut for cut in map(re.compile, CUTS) if all(cut.findall(piece) == [piece] for piece in self.ids)), None)

    def split(self, text: str) -> list[str]:
        """Parts of a normalised text that no merge can join."""
        return self.parts.findall(text) if self.parts else [text]

    def merge(self, word: str) -> array:
        """The ids of a part of a normalised text."""
        symbols, cost_of = list(word), self.costs.get
        last = len(symbols)
        agenda = [(cost, at, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if (cost := cost_of(pair)) is not None]
        heapify(agenda)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        while agenda:
            _, at, pair = heappop(agenda)
            gone = after[at]
            # A pair is out of date if one of its symbols has been merged with another since.
            if gone >= last or not symbols[at] or symbols[at] + symbols[gone] != pair:
                continue
            symbols[at], symbols[gone] = pair, ""
            right, left = after[gone], before[at]
            after[at] = right
            if right < last:
                before[right] = at
                if (cost := cost_of(pair + symbols[right])) is not None:
                    heappush(agenda, (cost, at, pair + symbols[right]))
            if left >= 0 and (cost := cost_of(symbols[left] + pair)) is not None:
                heappush(agenda, (cost, left, symbols[left] + pair))
        ids = array("I")
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self.of_byte[b] for b in symbol.encode())
        return ids

    def encode_words(self, words: list[str]) -> list[array]:
        """The ids of each part; raises ValueError if the library has others for one."""
        merged = [self.merge(word) for word in words]
        # The library puts a space before a text, so it gets those parts that start with one, without it.
        checked = [i for i, word in enumerate(words) if word[0] == SPACE and len(word) > 1]
        for i, ids in zip(checked, self.model.encode([words[i][1:] for i in checked], num_threads=1), strict=True):
            if ids != merged[i].tolist():
                raise ValueError(f"the library encodes {words[i]!r} differently: not a vocabulary of ordered merges")
        return merged


@lru_cache(maxsize=1)
def load(path: str) -> tuple[MergeVocabulary, PieceEncoder]:
    """The vocabulary of a model file, and its memory of words."""
    vocabulary = MergeVocabulary(path)
    return vocabulary, PieceEncoder(vocabulary.encode_words, "<u4", max_chars=4_000_000, split=vocabulary.split)


def _encode(batch, model: str, folder: str | None):
    vocabulary, encoder = load(tokenizer_path(model, folder))
    begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.model.bos_id(), vocabulary.model.eos_id()))
    texts = [vocabulary.model.normalize(text or "") for text in batch.column("text").to_pylist()]
    return [[begin + ids + end for ids in encoder.encode_texts(texts)]]


def _decode(batch, model: str, folder: str | None):
    library = load(tokenizer_path(model, folder))[0].model
    ids = batch.column("ids").to_pylist()
    texts = iter(library.decode([np.frombuffer(x, "<u4").tolist() for x in ids if x is not None], num_threads=1))
    return [[None if x is None else next(texts) for x in ids]]


def encode(docs: DataFrame, model: str = MODEL, folder: str | None = None) -> DataFrame:
    """(doc_id, ids) with the ids of each text as little-endian 32-bit numbers, between the begin and the end id.

    A null or empty text has those two alone. Repeated rows are encoded each
    for itself, and a null doc_id stays null. No documents give no rows.
    """
    return with_computed(docs.select("doc_id", "text"), "ids binary", partial(_encode, model=model, folder=folder))


def decode(encoded: DataFrame, model: str = MODEL, folder: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null ids stay null."""
    return with_computed(encoded, "decoded string", partial(_decode, model=model, folder=folder), drop=())


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with checksums of both."""
    return decode(encode(documents(spark, folder))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
