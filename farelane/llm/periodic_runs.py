"""Periodic runs: stretches of a text's words that repeat with some period.

A run whose words are equal ``lag`` places apart holds a sequence of words that
occurs twice at that lag; how long it is at least follows from the lag. So
lags are taken in classes. For each class the sequences of its guaranteed
length are indexed, and two occurrences in one document at a lag of the class
are a seed. Seeds are extended both ways along their lag, which gives the whole
run. A table of the furthest place covered at each lag tells seeds that an
earlier extension has covered.

A text that repeats a short period would have very many seeds at longer lags.
Sequences inside a run of at most half their length are therefore used at the
run's start only: a different run that begins or ends among them starts where
one of the two shorter runs does. That leaves a few seeds per word and class.

Sequences are named by numbers, those of twice the length from two names, so
equal names mean equal words and no hash can mislead.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import with_computed
from farelane.llm.words import words_of

MIN_WORDS = 12
#: Words looked at together; a longer text is taken alone.
WORDS_AT_ONCE = 400_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _named(first: np.ndarray, second: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """A number for each sequence made of two named ones, -1 where it occurs once; ``places`` are where both exist."""
    names = np.full(n, -1, np.int64)
    codes, known = pd.factorize(first * (second.max(initial=0) + 1) + second)
    often = np.bincount(codes, minlength=len(known))[codes] > 1
    names[places[often]] = codes[often]
    return names


def _doubled(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the sequences that start like a named one and end like the one ``step`` words later."""
    places = np.flatnonzero((names[:-step] >= 0) & (names[step:] >= 0)) if step < len(names) else np.zeros(0, np.int64)
    return _named(names[places], names[places + step], places, len(names))


def _matches(names: np.ndarray, places: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of each occurrence of the sequences at ``places`` that comes ``least`` to ``most`` words later."""
    n = len(names)
    named = np.flatnonzero(names >= 0)
    index = np.sort(names[named] * n + named)
    base = names[places] * n
    low = np.searchsorted(index, base + np.clip(places + least, 0, n))
    high = np.searchsorted(index, base + np.clip(places + most + 1, 0, n))
    count = np.maximum(high - low, 0)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(places, count)
    return start, index[np.repeat(low, count) + nth] % n - start


def _extended(levels: list[np.ndarray], place: np.ndarray, lag: np.ndarray, side: int) -> np.ndarray:
    """How far words from ``place`` on (side 1) or before it (side -1) equal those ``lag`` later."""
    at = place.copy()
    for level in range(len(levels) - 1, -1, -1):
        names, size = levels[level], 1 << level
        first = at if side > 0 else at - size
        inside = (first >= 0) & (first + lag < len(names))
        f = np.where(inside, first, 0)
        equal = inside & (names[f] >= 0) & (names[f] == names[np.where(inside, first + lag, 0)])
        at += side * size * equal
    return at


def _runs_of(levels: list[np.ndarray], place: np.ndarray, lag: np.ndarray, min_words: int) -> np.ndarray:
    """Runs (start, length, lag) around seeds, one for each stretch of equal words at a lag."""
    n = len(levels[0]) + 1
    seeds = np.unique(lag * n + place)
    seeds = seeds[np.diff(seeds, prepend=-2) != 1]
    lag, place = seeds // n, seeds % n
    end = _extended(levels, place, lag, 1)
    furthest = np.maximum.accumulate(lag * n + end)
    new = np.ones(len(seeds), bool)
    new[1:] = seeds[1:] > furthest[:-1]
    place, lag, end = place[new], lag[new], end[new]
    start = _extended(levels, place, lag, -1)
    equal = end - start
    whole = equal >= np.maximum(lag, min_words - lag)
    return np.column_stack([start, equal + lag, lag])[whole]


def find_runs(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs (start, length, period) in ``words``, numbers that stand for words, of the ``texts`` they belong to.

    A run has at least ``min_words`` words and twice its period, which is its
    smallest. It ends where a further word would break it.
    """
    n = len(words)
    levels = [_named(texts, words, np.arange(n), n)]
    while (levels[-1] >= 0).any() and 1 << len(levels) <= n:
        levels.append(_doubled(levels[-1], 1 << (len(levels) - 1)))
    runs = np.zeros((0, 3), np.int64)
    # The first class has the lags whose guaranteed length is below 8: half of min_words, rounded up, is enough for all.
    shortest = max((min_words + 1) // 2, 1)
    below = 1 << shortest.bit_length()
    power = 1 << (shortest.bit_length() - 1)
    if len(levels) < shortest.bit_length():
        return runs
    names = levels[shortest.bit_length() - 1]
    if shortest > power:
        names = _doubled(names, shortest - power)
    place, lag = _matches(names, np.flatnonzero(names >= 0), 1, below - 1)
    runs = _runs_of(levels, place, lag, min_words)
    for level in range(below.bit_length() - 1, len(levels)):
        size, names = 1 << level, levels[level]
        named = names >= 0
        if size >= 2 * shortest:
            short = runs[(runs[:, 1] >= size) & (2 * runs[:, 2] <= size)]
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, short[:, 0], 1)
            np.add.at(edges, short[:, 0] + short[:, 1] - size + 1, -1)
            starts = np.unique(short[:, 0])
            inner = np.cumsum(edges[:-1]) > 0
            before, back = _matches(names, starts, 1 - 2 * size, -size)
            inner[starts] = False
            place, lag = _matches(names, np.flatnonzero(named & ~inner), size, 2 * size - 1)
            place, lag = np.concatenate([place, before + back]), np.concatenate([lag, -back])
        else:
            place, lag = _matches(names, np.flatnonzero(named), size, 2 * size - 1)
        runs = np.concatenate([runs, _runs_of(levels, place, lag, min_words)])
    # A run is also found at multiples of its period; the smallest stands.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _search(texts: list[list[bytes]], min_words: int) -> tuple[list, list[str]]:
    """The runs of each text, by start and then period, and its words without their repetitions."""
    sizes = np.array([len(words) for words in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for words in texts for word in words]
    runs = find_runs(pd.factorize(flat)[0].astype(np.int64), np.repeat(np.arange(len(texts)), sizes), min_words)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(flat)))
    found, collapsed = [], []
    for words, at, size, low, high in zip(texts, first, sizes, cuts[:-1], cuts[1:], strict=True):
        if low < high:
            found.append([{"start": s - int(at), "length": length, "period": p} for s, length, p in runs[low:high].tolist()])
            words = [word for word, stays in zip(words, kept[at:at + size].tolist(), strict=True) if stays]
        else:
            found.append([])
        collapsed.append(b" ".join(words).decode("utf-8", "replace"))
    return found, collapsed


def _compute(batch, min_words: int):
    found, collapsed, held, size = [], [], [], 0
    for text in batch.column("text").to_pylist():
        words = words_of(text)
        if held and size + len(words) > WORDS_AT_ONCE:
            some = _search(held, min_words)
            found, collapsed, held, size = found + some[0], collapsed + some[1], [], 0
        held.append(words)
        size += len(words)
    some = _search(held, min_words) if held else ([], [])
    return [found + some[0], collapsed + some[1]]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed): each text's runs by start and then period, and its text with one period left of each.

    ``start`` numbers a run's first word from 0; ``length`` and ``period`` are in
    words. ``collapsed`` has its words joined by single spaces. A null or empty
    text has no runs and an empty one. Repeated rows are searched each for itself, and a
    null doc_id stays null. No documents give no rows.
    """
    return with_computed(docs.select("doc_id", "text"), f"runs {RUNS}, collapsed string", partial(_compute, min_words=min_words))


def run_summary(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its number of runs, the longest of them (ties: the first, then the shortest period), and checksums of all.

    ``exponent_milli`` is how often the longest run's period fits into it, in
    thousandths. The runs' checksum is taken over one line ``start,length,period``
    each. Without runs, the longest one's columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs(docs, min_words).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
