"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. ``run`` stores
every stage's result in the cluster's shared folder before the next begins.
The first stage gives every row a ``row_id``. Later stages tell rows apart by
it, as a doc_id may be missing or stand for several documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import near_duplicates, packing, quality_rules, repeated_spans, secret_scan
from farelane.llm.frames import documents, numbered, small_side, stored


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row_id in place of the doc_id, for operators that name documents by doc_id."""
    return docs.withColumn("doc_id", F.col("row_id")).drop("row_id")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those whose row_id is a doc_id in ``rows``."""
    dropped = small_side(stored(rows.select(F.col("doc_id").alias("row_id")), "dropped"))
    return docs.join(dropped, "row_id", "left_anti").select(*docs.columns)


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """``changed`` (columns of ``docs`` but text in ``other``, and a new text) in the columns of ``docs``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return changed.select(*[new.get(c, F.col("other")[c]).alias(c) for c in docs.columns])


def _other_columns(docs: DataFrame):
    return F.struct(*[c for c in docs.columns if c != "text"]).alias("other")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, each with a row_id."""
    docs = numbered(docs)
    return _without(docs, quality_rules.judge(_by_row(docs)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    return _without(docs, near_duplicates.group_near_duplicates(_by_row(docs)).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has, line breaks and all else as they were; emptied ones go."""
    rows = docs.select(F.col("row_id").alias("doc_id"), "text", _other_columns(docs))
    kept = repeated_spans.without_repeated_spans(rows, carried=("other",), layout=True)
    return _with_text(docs, kept.where("n_removed = 0 or n_removed < n_words"), "kept")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    found = secret_scan.find_secrets(_by_row(docs)).where("size(spans) > 0").withColumnRenamed("doc_id", "row_id")
    found = small_side(stored(found, "secrets"))
    hit = docs.select("row_id", "text", _other_columns(docs)).join(found, "row_id").drop("row_id")
    clean = docs.join(found.select("row_id"), "row_id", "left_anti").select(*docs.columns)
    return clean.union(_with_text(docs, secret_scan.mask_secrets(hit), "masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of equal length, one row for each piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
