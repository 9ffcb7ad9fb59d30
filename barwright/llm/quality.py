"""Document quality: a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.statistics import STATISTICS, text_statistics
from barwright.sources.tables import read_table

POOL_SHARE = 0.1
ROUND_SHARE = 0.001


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class its mean, the Cholesky factor of its covariance and its log prior; empty if untrained."""

    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()
    log_priors: tuple[float, ...] = ()

    def log_ratio(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 minus that of class 0, priors included; 0 if untrained."""
        if not self.means:
            return np.zeros(len(rows))
        density = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors, strict=True):
            z = np.linalg.solve(factor, (rows - mean).T)
            density.append(prior - 0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return density[1] - density[0]


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its key as text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and one column per text statistic; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def statistics(text: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics([t or b"" for t in text])))

    rows = documents.select("doc_id", statistics(F.col("text").cast("binary")).alias("row"))
    return rows.select("doc_id", *(F.col("row")[i].alias(name) for i, name in enumerate(STATISTICS)))


def fit_quality(documents: DataFrame, labels: DataFrame, pool_share: float = POOL_SHARE,
                round_share: float = ROUND_SHARE) -> QuadraticDiscriminant:
    """Fit the discriminant on ``labels`` (``doc_id``, ``quality`` 0 or 1; others are ignored).

    Every labelled document counts: Spark adds up each class's sums and products, and only those few
    numbers reach the driver. A class covariance is drawn towards the pooled one by ``pool_share``
    and towards a round one by ``round_share``. Without rows of both classes the model is untrained.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = document_statistics(documents).join(known, "doc_id")
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    totals = rows.groupBy("quality").agg(
        F.count("*"), *(F.sum(c) for c in STATISTICS),
        *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)).collect()
    if len(totals) < 2:
        return QuadraticDiscriminant()
    counts, means, spreads = [], [], []
    for row in sorted(totals, key=lambda r: r[0]):
        n, values = row[1], np.array(row[2:], float)
        mean, spread = values[:d] / n, np.zeros((d, d))
        for (i, j), v in zip(pairs, values[d:], strict=True):
            spread[i, j] = spread[j, i] = v / n - mean[i] * mean[j]
        counts.append(n)
        means.append(mean)
        spreads.append(spread)
    pooled = np.average(spreads, axis=0, weights=counts)
    ball = np.eye(d) * max(np.trace(pooled) / d, 1e-6)
    factors = [np.linalg.cholesky((1 - round_share) * ((1 - pool_share) * s + pool_share * pooled) + round_share * ball)
               for s in spreads]
    return QuadraticDiscriminant(tuple(means), tuple(factors), tuple(np.log(np.array(counts) / sum(counts))))


def quality_score(text: Column | str, model: QuadraticDiscriminant) -> Column:
    """Score from 0 to 1 of a text column, above one half where class 1 is likelier.

    The log ratio is squashed by ``x / (1 + |x|)``, which keeps far-out documents in order where a
    logistic curve would round them all to 0 or 1. Null and empty texts are scored as empty; an
    untrained model gives one half."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        ratio = model.log_ratio(text_statistics([t or b"" for t in texts]))
        return pd.Series(0.5 + 0.5 * ratio / (1 + np.abs(ratio)))

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))


def keep_good_documents(documents: DataFrame, model: QuadraticDiscriminant, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, unchanged."""
    return documents.where(quality_score("text", model) >= threshold)


def document_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document; a third of the labels is held out from training."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    out = held_out("doc_id", 3, 1)
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~out))
    scored = documents.select("doc_id", out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
