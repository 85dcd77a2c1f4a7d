"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a dozen statistics of its characters, words and lines.  Labelled texts give a
mean and a covariance per class; each covariance is shrunk towards the pooled one and towards a
multiple of the identity, which keeps it invertible for small classes.  A text's score is the
probability that follows from the difference of the two Gaussian log-densities, computed with
Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.words import word_hashes
from storelens.plans.storage import join_path, materialize

STATISTICS = (
    "length", "word_length", "upper", "digits", "stops", "marks", "foreign", "line_length",
    "distinct_words", "top_word", "repeated_grams",
)
_STOPS = [ord(c) for c in ".,;:'\"-()?"]
_MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c not in _STOPS]


def _statistics(data: np.ndarray, words: np.ndarray) -> list[float]:
    """Statistics in the order of ``STATISTICS``; shares are smoothed and on a logarithmic scale."""
    seen = np.bincount(data, minlength=256)
    size, n = len(data), len(words)
    share = lambda count, of: float(np.log((count + 0.5) / (of + 20.0)))
    _, counts = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(31) + words[:-1]) if n > 1 else words[:0]
    return [
        float(np.log1p(n)),
        float(np.log((size - n + 5.0) / (n + 1.0))),
        share(seen[65:91].sum(), size),
        share(seen[48:58].sum(), size),
        share(seen[_STOPS].sum(), size),
        share(seen[_MARKS].sum(), size),
        share(seen[192:].sum(), size),
        share(seen[10], n),
        share(len(counts), n),
        share(counts.max() if n else 0, n),
        share(max(n - 1, 0) - len(pairs), n),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the statistics of every whole text; a null text counts as empty."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [_statistics(data, code) for data, _, _, code in word_hashes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "x"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, x array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Prior, mean and inverse Cholesky factor of class 0 and class 1."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_scale: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = [
            self.log_prior[k] + self.log_scale[k] - 0.5 * np.square((x - self.mean[k]) @ self.whiten[k].T).sum(axis=1)
            for k in (0, 1)
        ]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, pooled: float = 0.1, spherical: float = 0.02) -> QuadraticDiscriminant:
    """Fit on ``x, label``; rows with a label other than 0 or 1 are left out.

    Spark sums the moments, so only ``2 * (1 + d + d * d)`` numbers reach the driver.  A class
    without rows takes the pooled mean and covariance; without any rows every score is 0.5.
    """
    d = len(STATISTICS)

    def moments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in rows:
            x = np.array(batch.column(0).flatten()).reshape(-1, d)
            for k in (0, 1):
                own = x[np.array(batch.column(1)) == k]
                total[k] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

    known = labelled.where(F.col("label").isin(0, 1)).select("x", F.col("label").cast("int"))
    sums = known.mapInArrow(moments, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(2 * (1 + d + d * d))
    for row in sums:
        total[row["i"]] = row["v"]
    total = total.reshape(2, -1)
    n = total[:, 0]
    every = total.sum(axis=0)

    def shape(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[1 : d + 1] / max(sums[0], 1.0)
        return mean, sums[d + 1 :].reshape(d, d) / max(sums[0], 1.0) - np.outer(mean, mean)

    common_mean, common = shape(every)
    within = sum(n[k] * shape(total[k])[1] for k in (0, 1)) / max(n.sum(), 1.0)
    means, whiten, log_scale = [], [], []
    for k in (0, 1):
        mean, own = shape(total[k]) if n[k] else (common_mean, common)
        own = (1 - pooled) * own + pooled * within
        level = max(np.trace(own) / d, 1e-6)
        factor = np.linalg.cholesky((1 - spherical) * own + spherical * level * np.eye(d))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        log_scale.append(-np.log(np.diag(factor)).sum())
    log_prior = np.log((n + 1.0) / (n.sum() + 2.0))
    return QuadraticDiscriminant(log_prior, np.array(means), np.array(whiten), np.array(log_scale))


def score(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id, score`` for ``doc_id, x``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = np.array(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.select("doc_id", "x").mapInArrow(batches, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score``: how likely each whole text is of good quality.

    Learns from ``labels.quality`` of the ids that aren't held out, and from the text alone.
    Repeated documents get equal scores; an empty table of documents gives no rows.
    """
    statistics = materialize(text_statistics(docs))
    known = labels.where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), F.col("quality").alias("label")
    )
    model = fit(statistics.join(known, F.col("doc_id") == F.col("_id")).select("x", "label"))
    return score(statistics, model)


def good_documents(docs: DataFrame, labels: DataFrame, at_least: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose score reaches ``at_least``."""
    bad = quality_scores(docs, labels).where(F.col("score") < at_least).select(F.col("doc_id").alias("_id")).distinct()
    whole = docs.select(F.struct("*").alias("_doc"))
    return whole.join(bad, F.col("_doc.doc_id") == F.col("_id"), "left_anti").select("_doc.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, with the held-out fold marked."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    scored = quality_scores(docs, spark.read.parquet(join_path(folder, "labels.parquet")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
