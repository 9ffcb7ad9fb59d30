"""Classification metrics as DataFrame aggregations.

All metrics take a DataFrame of (actual, predicted) labels or (score, label)
pairs and return small result DataFrames; nothing is collected to compute
them except the bucket boundaries of the ROC area, a bounded list.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of score buckets for the exact ROC area and for the binned one.
AUC_BUCKETS = 1024


def class_weights(labelled: DataFrame, label: str = "target") -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` for the k classes present."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # over the k class rows only
    return counts.select(
        F.col(label).cast("int").alias(label), F.col("rows").cast("long"),
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def with_class_weight(labelled: DataFrame, label: str = "target", weight_col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (a join with one row per class)."""
    w = class_weights(labelled, label).select(label, F.col("weight").alias(weight_col))
    return labelled.join(F.broadcast(w), label, "left")


def persistence_predictions(features: DataFrame) -> DataFrame:
    """Naive next-day baseline: predict 1 when today's return is positive."""
    return (features.where(F.col("target").isNotNull())
            .select("ticker", "timestamp", F.col("target").alias("actual"),
                    F.when(F.col("return") > 0, 1).otherwise(0).cast("int").alias("predicted"),
                    F.col("return").alias("score")))


def confusion_matrix(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for every (actual, predicted) cell of {0, 1} x {0, 1}, empty cells as 0."""
    sums = pairs.agg(*[
        F.sum(((F.col(actual) == a) & (F.col(predicted) == p)).cast("long")).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.coalesce(F.col(f"c{a}{p}"), F.lit(0)).cast("long").alias("count"))
                      for a in (0, 1) for p in (0, 1)])
    return sums.select(F.inline(cells))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_report(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages (0/0 is 0)."""
    a, p = F.col(actual), F.col(predicted)
    c = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(((a == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((a == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((a == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((a == 0) & (p == 0)).cast("long")).alias("tn"))
    tp, fp, fn, tn, n = (F.coalesce(F.col(x), F.lit(0)).cast("double") for x in ("tp", "fp", "fn", "tn", "n"))
    prec1, rec1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    prec0, rec0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1_1, f1_0 = _safe(2 * prec1 * rec1, prec1 + rec1), _safe(2 * prec0 * rec0, prec0 + rec0)
    sup1, sup0 = tp + fn, tn + fp

    def row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", prec0, rec0, f1_0, sup0),
        row("1", prec1, rec1, f1_1, sup1),
        row("accuracy", F.lit(None), F.lit(None), _safe(tp + tn, n), n),
        row("macro avg", (prec0 + prec1) / 2, (rec0 + rec1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _safe(prec0 * sup0 + prec1 * sup1, n), _safe(rec0 * sup0 + rec1 * sup1, n),
            _safe(f1_0 * sup0 + f1_1 * sup1, n), n),
    )
    return c.select(F.inline(rows))


def prediction_summary(pairs: DataFrame, actual: str | None = "actual", predicted: str = "predicted") -> DataFrame:
    """Total predictions, predicted positives, positive rate and (when labels exist) accuracy."""
    n = F.count(F.lit(1))
    pos = F.coalesce(F.sum((F.col(predicted) == 1).cast("long")), F.lit(0))
    aggs = [n.cast("long").alias("total"), pos.cast("long").alias("predicted_positive"),
            F.try_divide(pos.cast("double"), n).alias("positive_rate")]
    if actual:
        aggs.append(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"))
    return pairs.agg(*aggs)


def _auc_from_cells(cells: DataFrame, order: list[str], extra: list[str] = ()) -> DataFrame:
    """Mann-Whitney area from per-cell class counts ordered by ``order``.

    Each cell contributes its positives times the negatives of all lower
    cells, plus half its positives times its own negatives. ``cells`` holds
    one row per distinct ordering key with its bucket ``_b``; running totals
    run inside each bucket in parallel, and bucket totals are accumulated
    over the few buckets.
    """
    bucket_tot = cells.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    prefix = bucket_tot.select(
        "_b", (F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_below_b"))
    w = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = cells.withColumn("_below_in", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    # ``prefix`` has one row per bucket, at most AUC_BUCKETS rows: a proven bound.
    wins = within.join(F.broadcast(prefix), "_b", "left").select(
        "_pos", "_neg", *extra,
        (F.col("_pos") * (F.coalesce(F.col("_below_b"), F.lit(0)) + F.col("_below_in"))
         + F.lit(0.5) * F.col("_pos") * F.col("_neg")).alias("_w"))
    total = wins.agg(F.sum("_w").alias("_wins"),
                     F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
                     F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
                     *[F.sum(c).alias(c) for c in extra])
    return total.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives", "negatives", *extra)


def _with_score_buckets(rows: DataFrame, score: str, of: DataFrame, buckets: int, relative_error: float) -> DataFrame:
    """``rows`` with the bucket ``_b`` of their score, between approximate quantiles of the scores of ``of``."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({b for b in of.approxQuantile(score, probs, relative_error) if math.isfinite(b)})
    if not bounds:
        return rows.withColumn("_b", F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=score, outputCol="_b",
                      handleInvalid="keep").transform(rows)


def accuracy_and_auc(scored: DataFrame, score: str = "probability", label: str = "target",
                     predicted: str = "prediction") -> DataFrame:
    """Accuracy of ``predicted`` and exact ROC area of a probability in one pass: one row ``accuracy, auc``.

    Probabilities lie in [0, 1], so the buckets that localise the running sums
    are fixed-width slices of that interval and need no quantile pass.
    """
    data = scored.select(score, label, predicted)
    per_score = data.groupBy(score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
        F.sum((F.col(label) == F.col(predicted)).cast("long")).alias("_correct"))
    bucket = F.least(F.floor(F.col(score) * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)).cast("int")
    cells = per_score.withColumn("_b", bucket)
    out = _auc_from_cells(cells, [score], ["_correct"])
    n = F.col("positives") + F.col("negatives")
    return out.select(F.try_divide(F.col("_correct").cast("double"), n).alias("accuracy"), "auc")


def accuracy_and_auc_by(scored: DataFrame, group: str, score: str = "probability", label: str = "target",
                        predicted: str = "prediction") -> DataFrame:
    """``accuracy`` and exact ``auc`` (null with one class only) per value of ``group``, whose rows are few enough to sort in one task."""
    by_score = Window.partitionBy(group).orderBy(score)
    # Equal scores share the mean of their places.
    place = F.rank().over(by_score) + (F.count(F.lit(1)).over(Window.partitionBy(group, score)) - 1) / 2
    ups = F.count_if(F.col(label) == 1)
    pairs = ups * F.count_if(F.col(label) == 0)
    return scored.withColumn("_place", place).groupBy(group).agg(
        F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"),
        F.try_divide(F.sum(F.when(F.col(label) == 1, F.col("_place"))) - ups * (ups + 1) / 2, pairs).alias("auc"))


def roc_auc_exact(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked correctly, ties counting 1/2.

    Rows are first reduced to one cell per distinct score; cells are spread
    over score-range buckets from approximate quantiles, so the running sums
    over sorted scores run in parallel per bucket rather than in one task.
    """
    data = scored.where(F.col(score).isNotNull()).select(score, label)
    per_score = data.groupBy(score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"))
    cells = _with_score_buckets(per_score, score, per_score, AUC_BUCKETS, 1e-4)
    return _auc_from_cells(cells, [score])


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   buckets: int = AUC_BUCKETS) -> DataFrame:
    """Approximate ROC area from score buckets: pairs inside one bucket count 1/2.

    Buckets are quantiles of the negatives' scores, so each holds about
    1/buckets of the negatives; a misranked pair must share a bucket, hence
    the error is at most half the largest bucket's share of negatives
    (about 0.05% with 1,024 buckets), far inside 0.01.
    """
    data = scored.where(F.col(score).isNotNull()).select(score, label)
    negatives = data.where(F.col(label) == 0)
    bucketed = _with_score_buckets(data, score, negatives, buckets, 1.0 / (4 * buckets))
    cells = (bucketed.groupBy("_b").agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg")))
    return _auc_from_cells(cells.withColumn("_k", F.col("_b")), ["_k"])


def calibration(scored: DataFrame, probability: str = "probability", label: str = "target",
                bins: int = 10) -> DataFrame:
    """Predictions grouped into equal-width probability bins against the observed share of positives.

    One row per non-empty bin: its bounds, rows, mean predicted probability
    and observed positive rate. A well-calibrated model has the two close.
    """
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return (scored.where(F.col(label).isNotNull() & F.col(probability).isNotNull())
            .groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(probability).alias("mean_probability"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate"))
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                    "rows", "mean_probability", "observed_rate"))
