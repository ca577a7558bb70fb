"""Exact top-k search by inner product over buckets of vectors of similar length.

Vectors are sorted by length into blocks. Against a block, a query whose k-th
best score so far is s needs a cosine of at least s / (its length x the block's
longest). Above 1 the block is skipped whole. A high threshold bounds each
coordinate of a match to a narrow interval, so the query's largest coordinates
sort out most candidates; a low one only bounds the match's length. What is
left is multiplied out, so results are exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.frames import stored

K = 5
#: Vectors of similar length in a block, blocks searched in one go, and queries searched together.
BLOCK = 1024
BLOCKS = 16
QUERIES = 1024
#: Local cosine threshold from which coordinates are looked at, and how many of them.
COORDINATES_FROM = 0.6
COORDINATES = 3


def _matrix(vectors: list[list[int]]) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _blocks(batches, rows: int):
    """Consecutive vectors, ``rows`` to a block."""
    held = []
    for batch in batches:
        held += zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist(), strict=True)
        while len(held) >= rows:
            yield _block(held[:rows])
            held = held[rows:]
    if held:
        yield _block(held)


def _block(held: list[tuple[int, list[int]]]) -> pa.RecordBatch:
    ids, vectors = zip(*held, strict=True)
    matrix = _matrix(vectors)
    return pa.RecordBatch.from_arrays(
        [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([matrix.tobytes()]), pa.array([matrix.shape[1]], pa.int32()),
         pa.array([float(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)).max())])], ["ids", "matrix", "width", "longest"])


def candidates(q: np.ndarray, units: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Rows of a block whose product with ``q`` may reach ``least``; ``units`` are its vectors of length 1."""
    length, longest = float(np.sqrt((q.astype(float) ** 2).sum())), lengths.max()
    if least <= 0 or not length or not longest:
        return np.arange(len(lengths))
    cosine = least / (length * longest) - 1e-9  # a little less, for rounding
    if cosine > 1:
        return np.zeros(0, np.int64)
    rows = np.flatnonzero(lengths >= cosine * longest)
    if cosine >= COORDINATES_FROM:
        unit = q / length
        for c in np.argsort(-np.abs(unit))[:COORDINATES]:
            # Vectors within the angle of this cosine around the query have the coordinate between these.
            spread = np.sqrt((1 - cosine ** 2) * max(1 - unit[c] ** 2, 0)) + 1e-9
            low = cosine * unit[c] - spread if unit[c] >= -cosine else -1.1
            high = cosine * unit[c] + spread if unit[c] <= cosine else 1.1
            x = units[rows, c]
            rows = rows[(x >= low) & (x <= high)]
    return rows


def _search(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    query_ids = queries.column("vec_id").to_numpy()
    wanted = _matrix(queries.column("vector").to_pylist())
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
    for block in sorted(blocks.to_pylist(), key=lambda b: -b["longest"]):
        ids = np.frombuffer(block["ids"], np.int64)
        vectors = np.frombuffer(block["matrix"], np.int64).reshape(len(ids), block["width"])
        width = min(block["width"], wanted.shape[1])
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        units = np.zeros((len(ids), wanted.shape[1]))
        units[:, :width] = vectors[:, :width] / np.maximum(lengths, 1e-300)[:, None]
        for i, (query_id, q) in enumerate(zip(query_ids, wanted, strict=True)):
            scores, of = best[i]
            rows = candidates(q, units, lengths, scores[-1] if len(scores) == k else 0)
            rows = rows[ids[rows] != query_id]
            if len(rows):
                scores = np.concatenate([scores, vectors[rows, :width] @ q[:width]])
                of = np.concatenate([of, ids[rows]])
                first = np.lexsort((of, -scores))[:k]
                best[i] = scores[first], of[first]
    out = pd.DataFrame({"query_id": np.repeat(query_ids, [len(s) for s, _ in best]),
                        "vec_id": np.concatenate([of for _, of in best]), "score": np.concatenate([s for s, _ in best])})
    return pa.Table.from_pandas(out, preserve_index=False)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with vectors of other ids.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; products must fit 64 bits. Equal
    scores go to the smaller vec_id. Vectors of different lengths are compared as if filled up with zeros.
    Null ids and vectors take no part, nor do vectors that hold a null.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where("vec_id is not null and forall(vector, x -> x is not null)")

    vectors, queries = usable(vectors), usable(queries)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(vectors.withColumn("size", length).repartitionByRange(n, "size", "vec_id").sortWithinPartitions("size", "vec_id")
                    .select("vec_id", "vector").mapInArrow(partial(_blocks, rows=BLOCK),
                                                           "ids binary, matrix binary, width int, longest double"), "vectors")
    groups, sets = -(-blocks.count() // BLOCKS) or 1, -(-queries.count() // QUERIES) or 1
    # Each set of queries meets each group of blocks once.
    left = (queries.withColumn("set", F.pmod(F.xxhash64("vec_id"), F.lit(sets)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    right = (blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
             .withColumn("set", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sets - 1).cast("long")))))
    found = (left.groupBy("set", "part").cogroup(right.groupBy("set", "part"))
             .applyInArrow(partial(_search, k=k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest product of components in 256ths."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
