"""Perplexity of documents under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the three before it. Counts, contexts
and probabilities are tables that grow with the text and are joined, never held
whole: documents are packed into shards where they lie, each shard asks for the
distinct n-grams it has, joins give their probabilities, and the answers come to
the shard's texts, which are stored compressed and never shuffled. Texts less probable than usual for their language are rejected, where
usual is learnt from the quantiles of all its documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, small_side, stored, stored_by

#: An n-gram is four characters of 16 bits in one number, the latest lowest.
ORDER = 4
BITS = 16
#: A shard ends with the document that brings it to this many characters.
SHARD_CHARS = 8_000_000
#: A document is rejected if its log-perplexity exceeds the upper quartile by this many interquartile ranges, and by LEAST at least.
SPREAD = 4.0
LEAST = 0.1
#: Short texts vary more: five standard errors of a mean over the text's characters are added, of about this much each.
NOISE = 6.0


def grams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each character, with zeros before the text; of a wider character its lower 16 bits count."""
    if not text:
        return np.zeros(0, np.int64)
    units = (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") & 0xFFFF).astype(np.uint64)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), units])
    out = np.zeros(len(units), np.uint64)
    for i in range(ORDER):
        out = (out << np.uint64(BITS)) | padded[i:i + len(units)]
    return out.view(np.int64)


def _counted(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            found = [grams(t) for t in whole.slice(at, 2000).column("text").to_pylist()]
            keys, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["gram", "n"])


def _last(column: str, n: int) -> Column:
    """The last ``n`` characters of an n-gram."""
    return F.col(column) if n == ORDER else F.col(column).bitwiseAND(F.lit((1 << BITS * n) - 1))


def _context(column: str) -> Column:
    return F.shiftrightunsigned(column, BITS)


def levels(trusted: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from the highest: (gram, discounted share) and (context, weight left for the order below).

    The highest order counts occurrences. A lower one counts in how many
    different ways an n-gram is continued to the left.
    """
    counts = stored(trusted.select("text").mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    out = []
    for order in range(ORDER, 0, -1):
        seen = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
        n1, n2, n3, n4 = (max(x, 1) for x in seen)
        y = n1 / (n1 + 2 * n2)
        discounts = [min(max(x, 0.1), 0.95 * i) for i, x in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        rows = counts.withColumn("context", _context("gram")).withColumn("discount", discount)
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        shares = rows.join(contexts, "context").select("gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"))
        out.append((stored(shares, "shares"), stored(contexts.select("context", "rest"), "contexts")))
        if order > 1:
            counts = stored(counts.groupBy(_last("gram", order - 1).alias("gram")).agg(F.count("*").alias("n")), "grams")
    return out


def probabilities(wanted: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(gram, logp) of each distinct n-gram in ``wanted``: every order's share, and what it leaves goes to the next."""
    rows = wanted.withColumns({"p": F.lit(0.0), "left": F.lit(1.0)})
    for order, (shares, contexts) in zip(range(ORDER, 0, -1), model, strict=True):
        rows = (rows.withColumn("key", _last("gram", order)).withColumn("context", _context("key"))
                .join(shares.withColumnRenamed("gram", "key"), "key", "left").join(contexts, "context", "left")
                .select("gram", (F.col("p") + F.col("left") * F.coalesce("share", F.lit(0.0))).alias("p"),
                        (F.col("left") * F.coalesce("rest", F.lit(1.0))).alias("left")))
    return rows.select("gram", F.log(F.col("p") + F.col("left") / (1 << BITS)).alias("logp"))


PACKS = "shard long, gram long, texts binary"


def _pack(shard: int, batches: list[pa.RecordBatch], keys: list[np.ndarray]):
    """A shard's distinct n-grams, one a row, and a row with its documents, compressed together."""
    grams_of = np.unique(np.concatenate(keys))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
        out.write_table(pa.Table.from_batches(batches).combine_chunks())
    for found, texts in ((pa.array(grams_of), pa.nulls(len(grams_of), pa.binary())), (pa.nulls(1, pa.int64()), pa.array([sink.getvalue().to_pybytes()]))):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), shard)), found, texts], ["shard", "gram", "texts"])


def _packed(batches, shard_chars: int):
    shard, held, keys, chars = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        start = 0
        for at, text in enumerate(batch.column("text").to_pylist(), 1):
            keys.append(np.unique(grams(text)))
            chars += len(text or "")
            if chars >= shard_chars:
                yield from _pack(shard, [*held, batch.slice(start, at - start)], keys)
                shard, held, keys, chars, start = shard + 1, [], [], 0, at
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield from _pack(shard, held, keys)


def _scored(packs: pa.Table, answers: pa.Table) -> pa.Table:
    order = np.argsort(answers.column("gram").to_numpy())
    keys, logp = answers.column("gram").to_numpy()[order], answers.column("logp").to_numpy()[order]
    texts = pa.ipc.open_stream(packs.column("texts")[0].as_buffer()).read_all()
    out, n_chars = [], []
    for text in texts.column("text").to_pylist():
        out.append(float(-logp[np.searchsorted(keys, grams(text))].mean()) if text else None)
        n_chars.append(len(text or ""))
    return pa.table({"doc_id": texts.column("doc_id"), "lang": texts.column("lang"), "log_perplexity": pa.array(out, pa.float64()),
                     "n_chars": pa.array(n_chars, pa.int64())})


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, log_perplexity per character, n_chars) of every document; a null or empty text has no perplexity."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), "text")
    model = levels(trusted)
    packs = stored_by(docs.mapInArrow(partial(_packed, shard_chars=SHARD_CHARS), PACKS), "shard", "packs")
    asked = packs.where("gram is not null").select("shard", "gram")
    answers = asked.join(probabilities(asked.select("gram").distinct(), model), "gram")
    texts = packs.where("texts is not null").select(F.col("shard").alias("pack"), "texts")
    return (texts.groupBy("pack").cogroup(answers.groupBy("shard"))
            .applyInArrow(_scored, "doc_id long, lang string, log_perplexity double, n_chars long"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, perplexity, kept) of every document under a model of the texts in ``trusted``.

    A null or empty text has no perplexity and is not kept. A null language is
    a language of its own. Without trusted text every character is as likely as
    any other, and all texts are kept. Repeated rows are judged each for itself.
    """
    rows = stored(perplexities(docs, trusted), "perplexity")
    usual = rows.groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("usual"))
    low, high = F.col("usual")[0], F.col("usual")[1]
    limit = high + F.greatest(SPREAD * (high - low), F.lit(LEAST)) + NOISE / F.sqrt(F.greatest("n_chars", F.lit(1)))
    return rows.join(usual, "lang", "left").select(
        "doc_id", F.exp("log_perplexity").alias("perplexity"), F.coalesce(F.col("log_perplexity") <= limit, F.lit(False)).alias("kept"))


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled as good, and whether it is kept."""
    docs = documents(spark, folder)
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return judge(docs, docs.join(small_side(good), "doc_id", "left_semi"))
