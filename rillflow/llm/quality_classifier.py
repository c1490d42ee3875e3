"""Quality score of documents by regularised quadratic discriminant analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.text_stats import labelled_sample, ratios, text_stats
from rillflow.sources.tables import read_table

#: Most labelled documents that the classifier is fitted on.
MAX_LABELLED = 20_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, constant term."""

    centre: np.ndarray
    spread: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    @classmethod
    def fit(cls, stats: np.ndarray, quality: np.ndarray, to_pooled: float = 0.2, to_sphere: float = 0.05) -> Discriminant:
        """Class covariances are drawn towards the pooled one, then towards a sphere, so
        that they can be inverted even where a statistic never varies in a class."""
        width = stats.shape[1]
        rows = np.vstack([stats, np.zeros((1, width))]) if not len(stats) else stats
        centre, spread = rows.mean(axis=0), rows.std(axis=0)
        spread = np.where(spread > 1e-9, spread, 1.0)
        scaled = (stats - centre) / spread
        means, factors, offsets, scatters = [], [], [], []
        for label in (0, 1):
            own = scaled[quality == label]
            means.append(own.mean(axis=0) if len(own) else np.zeros(width))
            scatters.append((own - means[-1]).T @ (own - means[-1]))
        pooled = sum(scatters) / max(1, len(scaled))
        for label in (0, 1):
            n = int((quality == label).sum())
            cov = (1 - to_pooled) * scatters[label] / max(1, n) + to_pooled * pooled
            cov = (1 - to_sphere) * cov + to_sphere * max(np.trace(cov) / width, 1e-3) * np.eye(width)
            factor = np.linalg.cholesky(cov)
            factors.append(np.linalg.inv(factor))
            prior = (n + 1) / (len(scaled) + 2)
            offsets.append(float(np.log(prior) - np.log(np.diag(factor)).sum()))
        return cls(centre, spread, means, factors, offsets)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the two log densities."""
        scaled = (stats - self.centre) / self.spread
        logs = [
            offset - 0.5 * (((scaled - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def transformed(counts: Column) -> list[Column]:
    """Ratios on a scale where they spread more like a normal distribution."""
    return [F.sqrt(stat) for stat in ratios(counts).values()]


def held_out(doc_id: Column) -> Column:
    """True for a fixed quarter of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for each row of ``docs``.

    Null and empty texts are scored by their counts of zero. Without any label each
    text scores one half. Repeated rows get equal scores.
    """
    stats, quality = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), max_labelled)
    model = Discriminant.fit(np.sqrt(stats), quality)

    @F.arrow_udf(T.DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        width = len(model.centre)
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)))

    scored = docs.select("doc_id", text_stats("text").alias("counts"))
    scored = scored.select("doc_id", score(F.array(*transformed(F.col("counts")))).alias("score"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
