"""Quality classifier: regularised quadratic discriminant analysis.

Each document is described by transformed statistics of its text.  Each class
has a mean and a covariance shrunk towards a multiple of the identity; the
score comes from the difference of the two Gaussian log densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_stats import document_features, with_text_columns
from rivulet.llm.words import Texts

SHRINKAGE = 0.1
KEEP_SCORE = 0.7


@dataclass
class QualityModel:
    """Centre and scale of the features; per class the mean, the inverse
    Cholesky factor and the constant part of its log density."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    constants: list[float]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Posterior probability of the good class."""
        x = (features - self.centre) / self.scale
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """By label, the sum of (1, x)(1, x)' over all rows (quality, features)."""
    def partial(batches):
        sums = {}
        for batch in batches:
            label = batch.column("quality").to_numpy()
            x = batch.column("features").flatten().to_numpy().reshape(len(label), -1)
            x = np.column_stack([np.ones(len(x)), x])
            for k in np.unique(label):
                sums[k] = sums.get(k, 0) + x[label == k].T @ x[label == k]
        for k, total in sums.items():
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), k, np.int32)), pa.array(np.arange(len(cells), dtype=np.int32)),
                 pa.array(cells)], ["quality", "cell", "value"])

    cells = rows.mapInArrow(partial, "quality int, cell int, value double") \
        .groupBy("quality", "cell").agg(F.sum("value").alias("value")).toPandas()
    return {int(k): (v := g.sort_values("cell")["value"].to_numpy()).reshape(int(len(v) ** 0.5), -1)
            for k, g in cells.groupby("quality")}


def fit(documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel | None:
    """Learn from all documents (doc_id, text) that ``labels`` (doc_id,
    quality 0 or 1) marks; rows with null in either column don't count.

    Returns None where either class has fewer than two documents.
    """
    def features(texts: Texts) -> list[pa.Array]:
        x = document_features(texts)
        return [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))]

    marked = labels.where("doc_id is not null and quality in (0, 1)") \
        .select("doc_id", F.col("quality").cast("int")).distinct()
    described = with_text_columns(documents.select("doc_id", "text"), features, "features array<double>")
    sums = _moments(described.select("doc_id", "features").join(marked, "doc_id").select("quality", "features"))
    if any(k not in sums or sums[k][0, 0] < 2 for k in (0, 1)):
        return None
    both = sums[0] + sums[1]
    centre = both[0, 1:] / both[0, 0]
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - centre ** 2, 1e-6))
    model = QualityModel(centre, scale, [], [], [])
    for k in (0, 1):
        n, mean = sums[k][0, 0], sums[k][0, 1:] / sums[k][0, 0]
        spread = (sums[k][1:, 1:] / n - np.outer(mean, mean)) / np.outer(scale, scale)
        level = max(np.trace(spread) / len(mean), 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * level * np.eye(len(mean)))
        model.means.append((mean - centre) / scale)
        model.whiteners.append(np.linalg.inv(factor))
        model.constants.append(float(np.log(n / both[0, 0]) - np.log(np.diag(factor)).sum()))
    return model


def with_quality_score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with a column ``quality_score`` from 0 to 1.

    Null and empty texts are scored like any other, by their zero counts.
    Without a model every score is 1, so nothing is rejected unseen.
    """
    def scores(texts: Texts) -> list[pa.Array]:
        return [pa.array(model.scores(document_features(texts)) if model else np.ones(len(texts)))]

    return with_text_columns(documents, scores, "quality_score double")


def held_out() -> F.Column:
    """Rows whose labels are never learnt from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return with_quality_score(documents.select("doc_id", "text"), fit(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
