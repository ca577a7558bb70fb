"""Removal of long passages that another document has already, by a compacted de Bruijn graph of words.

Edges of the graph are k-mers of 16 words, of which only those that are the least
of some 35 neighbours are kept; every window of 50 words has one, and equal windows
have the same. An edge that goes on to the same next edge wherever it occurs does not
branch. Runs of such edges make up a path, found where its first document has them,
and only the head of each path is joined back to the texts: whoever has the head has
the whole path, so one row stands for all of its windows.

Windows beyond a path's ends are compared in stretches, those that share a least
k-mer together. Only one stretch of each wording is compared window by window.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.frames import documents, small_side, stored, with_computed
from farelane.llm.words import mixed, window_hashes, word_hashes, words_of

WINDOW = 50
EDGE = 16
#: A text is told from others with its doc_id by a hash of its own.
ROW = ["doc_id", "text_id"]
EDGES = "edge long, doc_id long, text_id long, at int, left int, right int, before int, after int"
#: A wording with more stretches than this is sent to them, instead of gathering them in one task.
FREQUENT = 10_000
SPANS = "doc_id long, text_id long, at int, n int, key long, windows array<long>"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def least_edges(kmers: np.ndarray, n: int) -> np.ndarray:
    """Where the least of each ``n`` consecutive k-mers is, the leftmost of equal ones; the upper 34 bits are compared."""
    places = np.uint64((1 << 30) - 1)
    least = (kmers & ~places) | np.arange(len(kmers), dtype=np.uint64)
    length = 1
    while length < n:
        step = min(length, n - length)
        least = np.minimum(least[:len(least) - step], least[step:])
        length += step
    return (least & places).astype(np.int64)


def links(kmers: np.ndarray, stops: np.ndarray, size: int, n: int) -> np.ndarray:
    """A hash of all words between consecutive ``stops``, both k-mers included.

    The text's own ends are stops of another kind than edges are.
    """
    start, end = stops[:-1], stops[1:]
    out = (end - start).astype(np.uint64)
    out[0] += np.uint64(1 << 20)
    out[-1] += np.uint64(1 << 21)
    for step in range(0, n + size, size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + kmers[np.minimum(start + step, end)])
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _edges(batches, window: int, size: int):
    names = [field.split()[0] for field in EDGES.split(", ")]
    for batch in batches:
        out = []
        for doc_id, text_id, text in zip(*[batch.column(c).to_pylist() for c in (*ROW, "text")], strict=True):
            words = words_of(text)
            if len(words) < window:
                continue
            kmers = window_hashes(word_hashes(words), size)
            least = least_edges(kmers, window - size + 1)
            at = least[np.append(True, np.diff(least) > 0)]
            stops = np.concatenate([[0], at, [len(kmers) - 1]])
            link, gaps = links(kmers, stops, size, window - size + 1), np.diff(stops).astype(np.int32)
            out.append((kmers[at].view(np.int64), np.full(len(at), doc_id), np.full(len(at), text_id), at.astype(np.int32),
                        gaps[:-1], gaps[1:], link[:-1], link[1:]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names)


def paths_of(edges: DataFrame) -> DataFrame:
    """(edge, span, left, right, first): the nonbranching paths that several documents have, by their first edge.

    ``span`` is the distance from the first edge to the last, ``left`` and ``right`` how far
    the text is the same beyond them wherever the path occurs, ``first`` the smallest doc_id.
    """
    graph = edges.groupBy("edge").agg(
        F.min(F.struct(*ROW, "at")).alias("source"), F.max("doc_id").alias("last"), F.min("left").alias("left"), F.min("right").alias("right"),
        (F.min("before") != F.max("before")).alias("forks_left"), (F.min("after") != F.max("after")).alias("forks_right"))
    repeated = graph.where("source.doc_id < last").select(
        "edge", "source.*", "forks_left", "forks_right", F.when(F.col("forks_left"), 0).otherwise(F.col("left")).alias("left"),
        F.when(F.col("forks_right"), 0).otherwise(F.col("right")).alias("right"))
    # All edges of a path have the same first document and follow each other there.
    order = Window.partitionBy(*ROW).orderBy("at")
    goes_on = ~F.col("forks_left") & ~F.lag("forks_right").over(order) & (F.lag("at").over(order) == F.col("at") - F.col("left"))
    return (repeated.withColumn("head", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("path", F.sum("head").over(order)).groupBy(*ROW, "path")
            .agg(F.min_by("edge", "at").alias("edge"), (F.max("at") - F.min("at")).alias("span"), F.min_by("left", "at").alias("left"),
                 F.max_by("right", "at").alias("right"))
            .select("edge", "span", "left", "right", F.col("doc_id").alias("first")))


def _spans_of(doc_id: int, text: str, paths: dict[str, np.ndarray], window: int, size: int):
    """(at, n, key, windows) of runs of windows: those an earlier document has for certain (no key), and those to compare."""
    hashes = word_hashes(words_of(text))
    least = least_edges(window_hashes(hashes, size), window - size + 1)
    order = np.argsort(paths["at"])
    at, span, left, right, first = (paths[c][order] for c in ("at", "span", "left", "right", "first"))
    low, high = np.maximum(at - left, 0), np.minimum(at + span + right + size - window, len(least) - 1)
    change = np.zeros(len(least) + 1, np.int64)
    earlier = (first < doc_id) & (low <= high)
    np.add.at(change, low[earlier], 1)
    np.add.at(change, high[earlier] + 1, -1)
    known = np.cumsum(change[:-1]) > 0
    # A window whose least edge is on a path occurs only where the path does.
    path = np.maximum(np.searchsorted(at, least, "right") - 1, 0)
    starts = np.arange(len(least))
    shared = (at[path] <= least) & (least <= at[path] + span[path])
    unsure = shared & ~known & ((starts < low[path]) | (starts > high[path]))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        yield start, end - start, None, None
    rows = np.flatnonzero(unsure)
    if len(rows):
        keys = window_hashes(hashes, window)
        breaks = np.flatnonzero((np.diff(rows) > 1) | (np.diff(least[rows]) != 0)) + 1
        begin, end = np.append(0, breaks), np.append(breaks, len(rows))
        # The first window and the last cover all words of the stretch.
        stretch = mixed(keys[rows[begin]] + mixed(keys[rows[end - 1]] + (end - begin).astype(np.uint64))).view(np.int64)
        windows = keys[rows].view(np.int64)
        for i, j, key in zip(begin.tolist(), end.tolist(), stretch.tolist(), strict=True):
            yield rows[i], j - i, key, windows[i:j]


def _spans(batches, window: int, size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("key", pa.int64()),
                        ("windows", pa.list_(pa.int64()))])
    for whole in batches:
        for row in range(0, whole.num_rows, 200):
            batch = whole.slice(row, 200)
            out = []
            for doc_id, text_id, text, paths in zip(*[batch.column(c) for c in (*ROW, "text", "paths")], strict=True):
                fields = {name: paths.values.field(name).to_numpy() for name in ("at", "span", "left", "right", "first")}
                out += [(doc_id.as_py(), text_id.as_py(), *span) for span in _spans_of(doc_id.as_py(), text.as_py(), fields, window, size)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def repeated_windows(docs: DataFrame, window: int = WINDOW, size: int = EDGE) -> DataFrame:
    """(doc_id, text_id, spans): runs of ``n`` windows from word ``at`` on that a document with a smaller doc_id has too."""
    edges = docs.mapInArrow(partial(_edges, window=window, size=size), EDGES)
    occurrences = edges.select("edge", *ROW, "at").join(paths_of(edges), "edge")
    paths = stored(occurrences.groupBy(*ROW).agg(F.collect_set(F.struct("at", "span", "left", "right", "first")).alias("paths")), "paths")
    texts = docs.join(small_side(paths.select(*ROW)), ROW, "left_semi")
    spans = stored(texts.join(paths, ROW).mapInArrow(partial(_spans, window=window, size=size), SPANS), "spans")
    compared = spans.where("key is not null")
    # Of each wording of a stretch, the first document; only these are compared window by window.
    wordings = stored(compared.groupBy("key").agg(F.min("doc_id").alias("first"), F.any_value("windows").alias("windows"),
                                                   F.count("*").alias("stretches")), "wordings")
    windows = wordings.select("key", "first", F.posexplode("windows").alias("place", "window"))
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    places = windows.join(earliest, "window").where("first > earliest").groupBy("key").agg(F.collect_set("place").alias("places"))
    answers = stored(wordings.select("key", "first", "stretches").join(places, "key", "left"), "answers")
    frequent = small_side(answers.where(F.col("stretches") > FREQUENT))
    rows = compared.select(*ROW, "at", "n", "key")
    found = (rows.join(frequent, "key").union(rows.join(frequent.select("key"), "key", "left_anti")
                                              .join(answers.where(F.col("stretches") <= FREQUENT), "key"))
             .select(*ROW, F.when(F.col("doc_id") > F.col("first"), F.array(F.struct("at", "n")))
                     .otherwise(F.transform("places", lambda i: F.struct((F.col("at") + i).alias("at"), F.lit(1).alias("n")))).alias("spans"))
             .where("spans is not null").select(*ROW, F.explode("spans").alias("span")))
    return (spans.where("key is null").select(*ROW, F.struct("at", "n").alias("span")).union(found)
            .groupBy(*ROW).agg(F.collect_set("span").alias("spans")))


def _ranges(batch, window: int):
    """Runs of windows as the few ranges of words that they cover: start, end, start, end and so on."""
    out = []
    for spans in batch.column("spans"):
        at, n = spans.values.field("at").to_numpy(), spans.values.field("n").to_numpy()
        order = np.argsort(at)
        start, end = at[order], np.maximum.accumulate((at + n - 1 + window)[order])
        apart = start[1:] > end[:-1]
        out.append(np.column_stack([start[np.append(True, apart)], end[np.append(apart, True)]]).ravel())
    return [out]


def _joined(text: str | None, words: list[bytes], ranges: list[int]) -> bytes:
    bounds = [0, *ranges, len(words)]
    return b" ".join(w for start, end in zip(bounds[::2], bounds[1::2], strict=True) for w in words[start:end])


def _cut(text: str | None, words: list[bytes], ranges: list[int]) -> bytes:
    """The text without the words in ``ranges`` and the white space after each, all else as it was."""
    whole = (text or "").encode("utf-8", "surrogatepass")
    if not ranges:
        return whole
    starts = [*[m.start() for m in WORD.finditer(whole)], len(whole)]
    bounds = [0, *[starts[i] for i in ranges], len(whole)]
    return b"".join(whole[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True))


def _kept(batch, keep):
    out = []
    for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
        words, ranges = words_of(text), ranges or []
        out.append((len(words), sum(ranges[1::2]) - sum(ranges[::2]), keep(text, words, ranges).decode("utf-8", "surrogatepass")))
    return list(zip(*out, strict=True))


def without_repeated_spans(docs: DataFrame, window: int = WINDOW, carried: tuple[str, ...] = (), layout: bool = False) -> DataFrame:
    """(doc_id, ``carried`` columns, n_words, n_removed, kept): each text without the words that an earlier document's window covers.

    ``kept`` joins the remaining words by single spaces or, with ``layout``, leaves
    the white space between them as it was. Texts shorter than a window, null and
    empty ones lose nothing (null gives an empty ``kept``), nor do rows without a
    doc_id; rows that share a doc_id do not remove each other. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, "text", F.xxhash64("text").alias("text_id"))
    spans = repeated_windows(docs.select(*ROW, "text").where("doc_id is not null"), window, min(EDGE, window // 2 + 1))
    ranges = stored(with_computed(spans, "ranges array<int>", partial(_ranges, window=window), drop=("spans",)), "repeats")
    return with_computed(docs.join(ranges, ROW, "left"), "n_words long, n_removed long, kept string",
                         partial(_kept, keep=_cut if layout else _joined), drop=("text", "text_id", "ranges"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, with a checksum of what is kept."""
    return without_repeated_spans(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
