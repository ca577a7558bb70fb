"""Vectors of whole numbers compressed to a few bytes: one codebook entry for each of their parts.

Codebooks are fitted by rounds of assigning every part to its nearest entry and
moving each entry to the mean of its parts. Only sums per entry leave the
tasks, so what the driver holds depends on the codebooks' size alone.

The nearest entry is found on Walsh-Hadamard transforms. Such a transform of m
numbers, filled up with zeros to a power of two, multiplies squared distances
by m and gathers most of a difference in its first coefficients, those with the
fewest changes of sign. Squared differences are added up in that order, and an
entry is out as soon as its sum exceeds the whole distance of another. All of
it is whole-number arithmetic, so ties and results are exact.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import small_side, stored, with_computed

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Coefficients that all entries are compared by, and those added at a time for the entries left.
FIRST = 2
NEXT = 4


@lru_cache(maxsize=4)
def transform_matrix(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for up to ``width`` numbers, a column for each coefficient, by changes of sign."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(axis=0), kind="stable")]


def transformed(parts: np.ndarray) -> np.ndarray:
    """The coefficients of each row; rows missing from the square matrix are those that only zeros would meet."""
    return parts @ transform_matrix(parts.shape[1])[:parts.shape[1]]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, the lower one of equals, and their squared distance."""
    x, c = transformed(parts), transformed(entries)
    sums = np.zeros((len(x), len(c)), np.int64)
    for k in range(min(FIRST, x.shape[1])):
        sums += (x[:, k, None] - c[:, k]) ** 2
    most = ((x - c[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    total = sums[row, entry]
    for k in range(FIRST, x.shape[1], NEXT):
        total = total + ((x[row, k:k + NEXT] - c[entry, k:k + NEXT]) ** 2).sum(axis=1)
        left = total <= most[row]
        row, entry, total = row[left], entry[left], total[left]
    order = np.lexsort((entry, total, row))
    best = order[np.diff(row[order], prepend=-1) != 0]
    return entry[best], total[best] // x.shape[1]


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as an array of (part, vector, place), filled up with zeros to ``parts`` times ``width`` numbers."""
    out = np.zeros((len(column), parts * width), np.int64)
    sizes = column.value_lengths().to_numpy()
    out[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
    return out.reshape(len(column), parts, width).transpose(1, 0, 2)


def _entry_sums(batches, codebooks: np.ndarray):
    """The count and the sum of the parts nearest to each entry, over all vectors of a task."""
    parts, entries, width = codebooks.shape
    sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            for part, rows in enumerate(_parts(whole.column("vector").slice(at, 1000), parts, width)):
                entry, _ = nearest(rows, codebooks[part])
                np.add.at(sums[part], entry, rows)
                counts[part] += np.bincount(entry, minlength=entries)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts.reshape(-1)[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))],
        ["slot", "count", "sums"])


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) for the ``vector`` column, arrays of whole numbers.

    Entries start as the vectors with the smallest ``vec_id`` (null ids last, ties by the vector); with fewer vectors
    there are fewer entries. Means are rounded down, and an unused entry stays. Vectors count as filled up with zeros to
    the longest one's length, rounded up to equal parts. None may be null or hold a null, and squared distances times
    twice a part's length must fit 64 bits. No vectors give empty codebooks. Repeated rows count each for itself.
    """
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    codebooks = np.ascontiguousarray(_parts(first.column("vector").combine_chunks(), parts, width))
    for _ in range(rounds if codebooks.size else 0):
        sums = vectors.select("vector").mapInArrow(partial(_entry_sums, codebooks=codebooks), "slot long, count long, sums array<long>")
        found = sums.groupBy("slot").agg(F.sum("count"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect()
        for slot, count, *total in found:
            codebooks[divmod(slot, codebooks.shape[1])] = [x // count for x in total]
    return codebooks


def _encoded(batch, codebooks: np.ndarray):
    parts, _, width = codebooks.shape
    found = [nearest(rows, codebook) for rows, codebook in zip(_parts(batch.column("vector"), parts, width), codebooks, strict=True)]
    codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
    return [[code.tobytes() for code in codes], sum(distance for _, distance in found)]


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, a byte per part, and ``error``, the squared distance to what the code stands for.

    Columns of these names that the table has already are replaced; ``vector`` goes.
    """
    if not codebooks.size:  # no vectors, or only empty ones: nothing to tell apart
        rows = vectors.drop("vector", "code", "error")
        return rows.withColumn("code", F.lit(bytes(codebooks.shape[0]))).withColumn("error", F.lit(0).cast("long"))
    return with_computed(vectors, "code binary, error long", partial(_encoded, codebooks=codebooks), drop=("vector", "code", "error"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code over codebooks of its components in 1024ths, with its error and that of its label."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    codebooks = fit_codebooks(vectors)
    codes = stored(encode_vectors(vectors, codebooks), "codes")
    labels = small_side(stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.reshape(-1).tolist()))).cast("binary"), 256).alias("codebooks_sha256"))
