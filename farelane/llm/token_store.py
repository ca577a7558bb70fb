"""Tokenised documents, stored once, with the offset of each document in the stream of all ids."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.frames import stored
from farelane.llm.pieces import PieceEncoder, RankEncoder, library_encoder, rank_encoder, tokenizer_path

SCHEMA = "doc_id long, part long, start_in_part long, n_tokens long, ids binary"


def encoder_of(tokenizer: str, folder: str | None) -> PieceEncoder | RankEncoder:
    """The encoder for a vocabulary file: a rank file, or one of the tokenizers library."""
    path = tokenizer_path(tokenizer, folder)
    return rank_encoder(path) if path.endswith(".tiktoken") else library_encoder(path)


def _encode(batches, tokenizer: str, folder: str | None, end_id: int, rows: int):
    encoder = encoder_of(tokenizer, folder)
    part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], encoder.dtype).tobytes()
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            ids = [x + end for x in encoder.encode_texts(batch.column("text").to_pylist())]
            lengths = np.array([len(x) // encoder.dtype.itemsize for x in ids], np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int64)), pa.array(starts), pa.array(lengths),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "start_in_part", "n_tokens", "ids"])


def id_dtype(tokenizer: str, folder: str | None = None) -> np.dtype:
    """The number type in which the ids of a tokenizer are stored."""
    return encoder_of(tokenizer, folder).dtype


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, ordered: bool = False) -> DataFrame:
    """Documents as stored ids with ``start``, the number of ids before each document.

    Each document's ids end with ``end_id``; a null or empty text has that id
    alone. Each task numbers the ids of its own documents; a running sum over
    the totals of all parts, one row per part, turns those into global offsets.
    With ``ordered`` the stream follows ascending doc_id (nulls first, ties in any order).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ordered:
        n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        docs = docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    rows = stored(docs.mapInArrow(
        partial(_encode, tokenizer=tokenizer, folder=folder, end_id=end_id, rows=1000), SCHEMA), "tokens")
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    # One short row per part, however large the parts.
    return (rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part"))
            .select("doc_id", "part", "start", "n_tokens", "ids"))
