"""Near duplicates by bottom-k sketches of word shingles under one hash function.

A sketch is the k smallest shingle hashes of a document. Documents with a
Jaccard similarity of 0.8 differ in at most a fifth of their union, so their
sorted hashes agree on some run of consecutive values: the inverted lists are
kept by runs of four retained values, which stay short even where single
shingles are very common. For sets of up to k shingles, runs are taken around
the end of the sorted set, and by the pigeonhole principle two linked sets then
always share one; for larger sets (k = 64) a link at exactly 0.8 is missed with
a probability below 1 in 10,000, and a closer one far more rarely.

Equal sets are one class from the start. Each list names a few of its members as
heads: the one whose own lists are longest, which in a group of edited copies is
the text they were made from, and some at random. Every class is first compared
with the heads that it shares most lists with, which joins large groups by a few
links a member; only then are pairs formed, and only between components that are
still apart. Texts that are close to the same head are paired by their
differences from it: two such texts, one of them not linked with the head, can
only be similar if they share enough of those differences. This rules out nearly
all pairs of a large group of edited copies and loses none. Other pairs are
formed within lists. Unions of sketches estimate the similarity of such pairs.
The likeliest few of any two components are tried before the rest, and every
link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.components import components
from farelane.llm.frames import documents, numbered, small_side, stored, with_computed
from farelane.llm.words import window_hashes, word_hashes

K = 64
RUN = 4
#: Texts at least this similar to their most similar head are paired by their differences from it.
CLOSE = 0.5
#: Random heads of a list, and heads that a class is compared with first.
HEADS = 3
FIRST_PAIRS = 4


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words, A-Z lower-cased; a shorter text is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)) or 1))


def _sketches(batch, size: int, k: int):
    sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
    return [[len(s) for s in sets], [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            [s[:k].tobytes() for s in sets], [(s[:k] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]]


def runs(sketch: np.ndarray, whole: bool, length: int = RUN) -> np.ndarray:
    """Keys of all runs of consecutive retained values; around the end if the sketch is the whole set."""
    if len(sketch) < length:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(np.concatenate([sketch, sketch[:length - 1]]) if whole else sketch, length))


def _lists(batches, k: int):
    for batch in batches:
        sizes = batch.column("n_shingles").to_numpy()
        keys = [runs(np.frombuffer(s, np.uint64), n <= k)
                for s, n in zip(batch.column("sketch").to_pylist(), sizes, strict=True)]
        row = np.repeat(np.arange(len(sizes)), [len(x) for x in keys])
        flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(flat), batch.column("class_id").take(pa.array(row)), pa.array(sizes[row])],
                                         ["key", "class_id", "n"])


def estimates(a: list[bytes], b: list[bytes], k: int) -> np.ndarray:
    """Jaccard similarities of pairs, from the k smallest values (their upper 32 bits) in the union of each pair's sketches."""
    none = np.iinfo(np.uint32).max
    both = np.full((len(a), 2 * k), none, np.uint32)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        both[i, :len(x) // 4] = np.frombuffer(x, np.uint32)
        both[i, k:k + len(y) // 4] = np.frombuffer(y, np.uint32)
    both.sort(axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1])
    real = both != none
    first = np.cumsum(~again & real, axis=1) <= k
    return (again & real & first).sum(axis=1) / np.maximum((~again & real & first).sum(axis=1), 1)


def _estimated(batches, k: int):
    for batch in batches:
        similar = estimates(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), k)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar)], ["a", "b", "similar"])


def _compared(batches, size: int, percent: int):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets: dict[int, np.ndarray] = {}
            common, sizes = [], []
            for a, b, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b")), strict=True):
                for key, text in ((a, text_a), (b, text_b)):
                    if key not in sets:
                        sets[key] = shingle_set(text, size)
                common.append(len(np.intersect1d(sets[a], sets[b], assume_unique=True)))
                sizes.append((len(sets[a]), len(sets[b])))
            common, sizes = np.array(common, np.int64), np.array(sizes, np.int64).reshape(-1, 2)
            linked = 100 * common >= percent * (sizes.sum(axis=1) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), *map(pa.array, (common, sizes[:, 0].copy(), sizes[:, 1].copy(), linked))],
                ["a", "b", "common", "n_a", "n_b", "linked"])


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    ids = small_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(ids, "doc_id", "left_semi")
    return pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")


def compared(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids with the sizes of their full sets and of what is common to them, and whether that links them."""
    return stored(_with_texts(pairs, docs).mapInArrow(
        partial(_compared, size=size, percent=percent), "a long, b long, common long, n_a long, n_b long, linked boolean"), "links")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    return compared(pairs, docs, size, percent).where("linked").select("a", "b")


def _differences(batches, size: int):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            heads: dict[int, np.ndarray] = {}
            found, added = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for head, text, text_of_head in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b")), strict=True):
                if head not in heads:
                    heads[head] = shingle_set(text_of_head, size)
                own = shingle_set(text, size)
                found.append(np.setxor1d(own, heads[head], assume_unique=True))
                added.append(np.isin(found[-1], own, assume_unique=True))
            row = pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in found[1:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(row), pa.array(np.concatenate(found).view(np.int64)),
                 pa.array(np.concatenate(added).astype(np.int64))], ["class_id", "shingle", "added"])


def pairs_around_heads(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts around the same head that may be linked although their components are apart.

    ``members`` has class_id, n, root, head, n_head and head_root. In a pair of
    different components, at least one text is in another than the head and so
    not linked with it. Differences are ordered from rare to common. The first
    that a pair shares bounds how many it shares in all, by those that follow;
    shingles added to the head's and those missing from them count separately.
    """
    astray = F.col("root") != F.col("head_root")
    members = stored(members.join(members.where(astray).select("head").distinct(), "head", "left_semi"), "members")
    found = stored(_with_texts(members.select(F.col("class_id").alias("a"), F.col("head").alias("b")), docs)
                   .mapInArrow(partial(_differences, size=size), "class_id long, shingle long, added long")
                   .join(members, "class_id"), "differences")
    found = found.join(found.groupBy("head", "shingle").agg(F.count("*").alias("texts")), ["head", "shingle"])
    onwards = Window.partitionBy("class_id").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    found = (found.withColumn("left", F.count("*").over(onwards)).withColumn("added", F.sum("added").over(onwards))
             .withColumn("missing", F.col("left") - F.col("added"))
             .withColumn("differences", F.count("*").over(Window.partitionBy("class_id"))))
    # Twice (100 + percent) times the differences that a pair must share, less what the other text adds to that.
    needed = (100 + percent) * F.col("differences") - (100 - percent) * F.col("n")
    found = stored(found.select("head", "shingle", "class_id", "root", "added", "missing", needed.alias("needed"), astray.alias("astray"),
                                (2 * (100 + percent) * F.col("left") >= needed + (100 - percent) * F.col("n_head")).alias("early")), "ordered")
    other = found.where("early").select("head", "shingle", *[F.col(c).alias(f"{c}_b") for c in ("class_id", "root", "added", "missing", "needed")])
    shared = F.least("added", "added_b") + F.least("missing", "missing_b")
    return (found.where("astray").join(other, ["head", "shingle"])
            .where((F.col("root") != F.col("root_b")) & (2 * (100 + percent) * shared >= F.col("needed") + F.col("needed_b")))
            .select(F.least("class_id", "class_id_b").alias("a"), F.greatest("class_id", "class_id_b").alias("b")))


def _both_ways(tested: DataFrame) -> DataFrame:
    """Each compared pair twice, with either text as the head of the other."""
    similar = (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("similar")
    of = [F.struct(F.col(x).alias("class_id"), F.col(f"n_{x}").alias("n"), F.col(y).alias("head"), F.col(f"n_{y}").alias("n_head"), similar)
          for x, y in ("ab", "ba")]
    return tested.select(F.explode(F.array(*of)).alias("of")).select("of.*")


def _leaders(tested: DataFrame) -> DataFrame:
    """(class_id, head): one head for as many texts of a group as possible, not only for those compared with it so far.

    Each text follows the head that most texts are close to, itself included, and then the one that this head follows.
    """
    close = _both_ways(tested).where(F.col("similar") >= CLOSE).select("class_id", "head")
    close = close.union(close.select("class_id", F.col("class_id").alias("head")).distinct())
    followers = close.groupBy("head").agg(F.count("*").alias("followers"))
    first = close.join(followers, "head").groupBy("class_id").agg(F.max(F.struct("followers", "head"))["head"].alias("head"))
    return first.join(first.toDF("head", "leader"), "head").select("class_id", F.col("leader").alias("head"))


def _with_roots(rows: DataFrame, roots: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the component of the class in ``column``; a class without links is its own."""
    named = roots.select(F.col("id").alias(column), F.col("root").alias("_root"))
    return rows.join(named, column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, k: int = K) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document with a doc_id.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` similarity. A null, empty or blank text has no shingles and is
    linked with nothing. doc_ids are taken to be unique; repeated rows with equal
    text share a component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    rows = stored(with_computed(docs, "n_shingles long, fingerprint binary, sketch binary, short binary", partial(_sketches, size=size, k=k)),
                  "sketches")
    full = rows.where("n_shingles > 0")
    classes = full.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    heads = full.withColumnRenamed("doc_id", "class_id").join(classes, ["fingerprint", "class_id"], "left_semi")
    lists = heads.select("class_id", "n_shingles", "sketch").mapInArrow(partial(_lists, k=k), "key long, class_id long, n long")
    shared = lists.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    lists = stored(lists.join(shared, "key"), "lists")
    # A random head is the first member in an order of all classes, so that a group's lists share their heads.
    orders = [F.xxhash64("class_id", F.lit(i)) for i in range(HEADS)]
    central = lists.groupBy("class_id").agg(F.sum("members").alias("reach"))
    heads_of = lists.join(central, "class_id").groupBy("key").agg(F.array_distinct(F.array(*[
        F.max(F.struct(order.alias("at"), F.col("class_id").alias("head")))["head"] for order in [F.col("reach"), *orders]]))
        .alias("heads"))

    overlaps = (lists.join(heads_of, "key").select("class_id", F.explode("heads").alias("head")).where("class_id != head")
                .groupBy("class_id", "head").count())
    best = Window.partitionBy("class_id").orderBy(F.desc("count"), "head")
    tested = stored(overlaps.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= FIRST_PAIRS)
                    .select(F.least("class_id", "head").alias("a"), F.greatest("class_id", "head").alias("b")).distinct(), "pairs")
    tested = compared(tested, docs, size, percent)
    leaders = stored(_leaders(tested), "leaders")
    led = leaders.where("class_id != head").select(F.least("class_id", "head").alias("a"), F.greatest("class_id", "head").alias("b")).distinct()
    tested = tested.union(compared(stored(led.join(tested, ["a", "b"], "left_anti"), "pairs"), docs, size, percent))
    links = tested.where("linked").select("a", "b")
    joined = components(links)
    nearest = _both_ways(tested).join(leaders, ["class_id", "head"], "left_semi").where(F.col("similar") >= CLOSE).drop("similar")
    nearest = stored(_with_roots(_with_roots(nearest, joined, "class_id", "root"), joined, "head", "head_root"), "nearest")

    apart = _with_roots(lists.drop("members"), joined, "class_id", "root")
    mixed = apart.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = stored(apart.join(mixed.select("key"), "key", "left_semi").join(nearest.select("class_id", "head"), "class_id", "left")
                   .select("key", "class_id", "n", "root", "head"), "apart")
    near = ((F.col("root") < F.col("root_b")) & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
            & F.coalesce(F.col("head") != F.col("head_b"), F.lit(True)))
    pairs = (apart.join(apart.toDF("key", "b", "n_b", "root_b", "head_b"), "key").where(near)
             .select(F.least("class_id", "b").alias("a"), F.greatest("class_id", "b").alias("b"))
             .union(pairs_around_heads(nearest, docs, size, percent)).distinct().join(tested, ["a", "b"], "left_anti"))
    sketches = heads.select("class_id", F.col("short").alias("sketch")).dropDuplicates(["class_id"])
    margin = 5 * (percent / 100 * (1 - percent / 100) / k) ** 0.5
    pairs = stored(pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
                   .mapInArrow(partial(_estimated, k=k), "a long, b long, similar double")
                   .where(F.col("similar") >= percent / 100 - margin), "pairs")

    between = [F.least("root_a", "root_b"), F.greatest("root_a", "root_b")]
    ranked = Window.partitionBy(*between).orderBy(F.desc("similar"), "a", "b")
    likely = (_with_roots(_with_roots(pairs, joined, "a", "root_a"), joined, "b", "root_b")
              .withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= FIRST_PAIRS).select("a", "b"))
    links = links.union(confirmed(stored(likely, "pairs"), docs, size, percent))
    joined = components(links)
    rest = _with_roots(_with_roots(pairs, joined, "a", "root_a"), joined, "b", "root_b").where("root_a != root_b")
    roots = components(links.union(confirmed(stored(rest.select("a", "b"), "pairs"), docs, size, percent)))

    of_class = (classes.join(roots.withColumnRenamed("id", "class_id"), "class_id", "left")
                .select("fingerprint", F.coalesce("root", "class_id").alias("root")))
    return (rows.select("doc_id", "n_shingles", "fingerprint").join(of_class, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def groups_of_rows(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row, also of those that share a doc_id or have none.

    ``component_id`` is the smallest doc_id of the row's group, null if no row of
    the group has one. One row of each group is kept, one with that doc_id.
    """
    docs = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    names = docs.select("row_id", "doc_id")
    groups = stored(group_near_duplicates(docs.select(F.col("row_id").alias("doc_id"), "text"), size, percent)
                    .toDF("row_id", "n_shingles", "first"), "groups")
    # Most rows are groups of their own and need no look-up of another row's doc_id.
    alone = F.col("row_id") == F.col("first")
    firsts = groups.where(~alone).select("first").distinct().join(names.toDF("first", "first_doc_id"), "first")
    return (groups.join(names, "row_id").join(firsts, "first", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first_doc_id")).alias("component_id"),
                    alone.alias("kept")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies by two-word shingles; the first of a group is kept."""
    return groups_of_rows(documents(spark, folder), size=2)
