"""Packing: all documents form one stream of ids, which is cut into sequences of a fixed length.

Only the last sequence is short, so there is no padding elsewhere. A document
that crosses a cut continues in the next sequence; one boundary record per
piece says where it lies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents
from farelane.llm.token_store import id_dtype, tokenised

SEQUENCE_LENGTH = 2048
TOKENIZER = "byte_bpe_50k.tiktoken"
END_ID = 1
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _cut(batches, length: int, dtype: str):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            first = batch.column("start").to_numpy()
            tokens = batch.column("n_tokens").to_numpy()
            count = (first + tokens - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = first[row] // length + nth
            start = np.maximum(sequence * length, first[row])
            end = np.minimum((sequence + 1) * length, (first + tokens)[row])
            ids = [np.frombuffer(x, dtype).astype("<u4") for x in batch.column("ids").to_pylist()]
            pieces = [ids[r][a:b].tobytes() for r, a, b in zip(row, start - first[row], end - first[row], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (
                    start - first[row], end - start, tokens[row], sequence, start - sequence * length)),
                 pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, length: int = SEQUENCE_LENGTH, tokenizer: str = TOKENIZER, end_id: int = END_ID,
         folder: str | None = None) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids; ``ids`` are little-endian 32-bit numbers.

    A null or empty text is its end id alone. Repeated rows are packed each for
    itself, and a null doc_id stays null. No documents give no pieces.
    """
    stream = tokenised(docs, tokenizer, end_id, folder).select("doc_id", "start", "n_tokens", "ids")
    return stream.mapInArrow(partial(_cut, length=length, dtype=id_dtype(tokenizer, folder).str), SCHEMA)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
