"""Helpers shared by the operators: columns computed from text in Arrow batches, and stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from farelane.session import new_run_dir


#: A task hands rows to Python in batches of about this size. Several copies of a batch are in memory at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this, Python gets rows in batches of ``BATCH_BYTES``, however long their texts are."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: later steps do not compute it again."""
    path = new_run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` stored in buckets of ``column``, so that rows can be grouped by it without being shuffled."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with small_batches(spark):
        df.write.bucketBy(buckets, column).option("path", new_run_dir(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name goes: files under a path of their own stay
    return rows


def documents(spark, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with ``row_id``: a number of each row's own that ascends with doc_id, missing ones last.

    doc_id may be missing or repeated; what is found out about a row is joined back by ``row_id``.
    """
    # The second key spreads rows with the same doc_id, or none, over all tasks.
    rows = docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(F.col("doc_id").cast("long").asc_nulls_last(), "row_id")
    return stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "documents")


def with_computed(df: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = ("text",),
                  rows: int = 1000) -> DataFrame:
    """``df`` without ``drop``, with new ``columns`` (DDL) whose values ``compute`` gives per batch of up to ``rows`` rows."""
    new = _parse_datatype_string(columns)
    kept = [f for f in df.schema.fields if f.name not in drop]
    schema = StructType([*kept, *new.fields])
    names, types = [f.name for f in kept], to_arrow_schema(new).types

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                values = [pa.array(v, t) for v, t in zip(compute(batch), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *values], schema.names)

    return df.mapInArrow(run, schema)


#: A table of up to this many short rows may be sent to every task; larger ones are shuffled.
MOST_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table of short rows, marked for broadcasting if a count shows that it is small enough."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df
