"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model has a short vector per term, whose products
weigh pairs: an insult next to a mention of a group can count for more than the
two alone, and two words that are harmless alone can be toxic together. Terms
are words and their beginnings, which stand for all endings of a stem. They are
hashed into a fixed number of buckets, and all that several texts have count, as
no count of single terms shows which matter in pairs.

Single weights are fitted first. What they leave unexplained gives every pair of
terms a weight: how much more toxic texts with both are than expected. The
vectors are that table's leading eigenvectors, found without writing it out. How
far they count is fitted on texts kept back until then, so pairs that only
happened to go together there fall to zero.
"""

from __future__ import annotations

import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, stored, with_computed
from farelane.llm.pieces import PieceEncoder
from farelane.llm.training import sigmoid

#: Labelled documents used for training, half of them toxic if there are enough, the first in a random order. The driver
#: holds their buckets, so texts with more different terms than MAX_TERMS are not learnt from.
MAX_LABELLED = 8000
MAX_TERMS = 5000
BUCKETS = 1 << 18
STEMS = (5, 6)
FACTORS = 4
#: Texts that must have a term, and the smallest part of a vector's greatest entry that is kept.
MIN_TEXTS = 3
LEAST_ENTRY = 0.2
WORD = re.compile(r"\w+")


def hashed_terms(piece: str) -> list[int]:
    """Buckets of the words in a piece of text and of their beginnings."""
    terms = {w for w in WORD.findall(piece.lower())}
    terms |= {f"{w[:n]}*" for w in terms for n in STEMS if len(w) >= n}
    return [zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms]


class FeatureFinder:
    """The distinct buckets of each text's terms."""

    def __init__(self):
        self.encoder = PieceEncoder(lambda pieces: map(hashed_terms, pieces), "<u4")

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        return [np.unique(np.frombuffer(x, "<u4")) for x in self.encoder.encode_texts(texts)]


def _features(batch):
    return [[x.tobytes() for x in FeatureFinder()(batch.column("text").to_pylist())]]


def _sums(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Per text the sum of its terms' weights, then for each vector the sum over all pairs of its terms."""
    sizes = np.array([len(f) for f in features], np.int64)
    some = sizes > 0
    sums = np.zeros((len(features), 1 + 2 * FACTORS))
    if some.any():
        rows = weights[np.concatenate(features)].astype(float)
        sums[some] = np.add.reduceat(np.column_stack([rows, rows[:, 1:] ** 2]), (np.cumsum(sizes) - sizes)[some], axis=0)
    return np.column_stack([sums[:, 0], (sums[:, 1:1 + FACTORS] ** 2 - sums[:, 1 + FACTORS:]) / 2])


def raw_scores(features: list[np.ndarray], weights: np.ndarray, bias: float) -> np.ndarray:
    """Bias, term weights, and the products of the vectors of every two terms present."""
    return bias + _sums(features, weights).sum(axis=1)


def _single_weights(of: np.ndarray, row: np.ndarray, toxic: np.ndarray, steps: int = 80, rate: float = 0.05,
                    penalty: float = 3e-4) -> tuple[np.ndarray, float]:
    """A weight per term and the bias, by logistic loss with a penalty; text ``row[i]`` has term ``of[i]``."""
    n, texts = int(of.max(initial=-1)) + 1, len(toxic)
    weights, mean, square, bias, bias_mean = np.zeros(n), np.zeros(n), np.zeros(n), -2.0, 0.0
    for step in range(1, steps + 1):
        error = (sigmoid(np.bincount(row, weights[of], texts) + bias) - toxic) / texts
        gradient, own = np.bincount(of, error[row], n), weights.copy()
        # A weight leaves zero only if that gains more than the penalty, and stops there on its way to the other side.
        gradient = np.where(own != 0, gradient + penalty * np.sign(own), np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient * gradient
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
        weights[own * weights < 0] = 0
        bias_mean = 0.9 * bias_mean + 0.1 * float(error.sum())
        bias -= 2 * bias_mean
    return weights, bias


def _pair_vectors(of: np.ndarray, row: np.ndarray, missing: np.ndarray, steps: int = 12) -> np.ndarray:
    """Leading eigenvectors of the table that gives two terms the sum of ``missing`` over the texts with both."""
    n = int(of.max(initial=-1)) + 1
    alone = np.bincount(of, missing[row], n)[:, None]
    vectors, shift = np.linalg.qr(np.random.default_rng(0).normal(size=(n, FACTORS)))[0], 0.0
    for _ in range(steps):
        joint = np.column_stack([np.bincount(row, v[of], len(missing)) for v in vectors.T])
        table = np.column_stack([np.bincount(of, (missing * j)[row], n) for j in joint.T]) - alone * vectors
        # The shift keeps negative eigenvalues, which no product of vectors can stand for, from leading.
        vectors, sizes = np.linalg.qr(table + shift * vectors)
        shift = max(shift, 0.3 * np.abs(np.diag(sizes)).max())
    return np.where(np.abs(vectors) < LEAST_ENTRY * np.abs(vectors).max(axis=0), 0, vectors)


def _shares(parts: np.ndarray, toxic: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """The bias and how far the sum of weights and each vector's pairs count, by logistic regression; never below zero."""
    columns, live = np.column_stack([np.ones(len(parts)), parts]), np.arange(1 + parts.shape[1])
    while True:
        x, share = columns[:, live], np.zeros(len(live))
        for _ in range(30):
            p = sigmoid(x @ share)
            share -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(live)), x.T @ (p - toxic) + ridge * share)
        if (share[1:] >= 0).all():
            break
        live = live[np.append(True, share[1:] >= 0)]
    out = np.zeros(columns.shape[1])
    out[live] = share
    return out


def fit(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """A row per bucket, its weight and then its vector, and the bias. A fifth of the texts only decides how far each counts."""
    weights, order = np.zeros((BUCKETS, 1 + FACTORS), np.float32), np.random.default_rng(1).permutation(len(toxic))
    back, main = np.split(order, [len(order) // 5])
    flat = np.concatenate([*[features[i] for i in main], np.zeros(0, np.uint32)])
    row = np.repeat(np.arange(len(main)), [len(features[i]) for i in main])
    common = np.bincount(flat, minlength=BUCKETS)[flat] >= MIN_TEXTS
    buckets, of = np.unique(flat[common], return_inverse=True)
    row = row[common]
    if len(buckets) < FACTORS or not len(back):
        return weights, -2.0
    single, bias = _single_weights(of, row, toxic[main])
    missing = (toxic[main] - sigmoid(np.bincount(row, single[of], len(main)) + bias)) / len(main)
    weights[buckets] = np.column_stack([single, _pair_vectors(of, row, missing)])
    bias, *shares = _shares(_sums([features[i] for i in back], weights), toxic[back])
    return weights * np.array([shares[0], *np.sqrt(shares[1:])], np.float32), float(bias)


def _scores(batches, weights: np.ndarray, bias: float):
    find = FeatureFinder()
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            scores = sigmoid(raw_scores(find(batch.column("text").to_pylist()), weights, bias)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, score) for every document, learnt from the texts of ``labelled`` (doc_id, toxic 0 or 1).

    A null or empty text has no terms and gets the score of a text without any
    feature, as do all texts if there are next to no labels. Rows without a label are
    not learnt from; repeated rows are scored each for itself. No documents give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    some = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2) for label in (0, 1)]
    sample = stored(docs.join(F.broadcast(some[0].union(some[1])), "doc_id").where("text is not null"), "labelled")
    rows = with_computed(sample.select("toxic", "text"), "features binary", _features).where(F.octet_length("features") <= 4 * MAX_TERMS).collect()
    weights, bias = fit([np.frombuffer(r.features, "<u4") for r in rows], np.array([r.toxic for r in rows], float))
    return docs.mapInArrow(partial(_scores, weights=weights, bias=bias), "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the doc_ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_toxicity(documents(spark, folder), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
