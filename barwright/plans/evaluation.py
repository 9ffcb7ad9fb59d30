"""Label statistics, seeded splits and baseline metrics over the feature table.

The stand-in model used by the metric jobs is naive persistence: predict that
tomorrow moves like today (1 when today's return is positive). It needs no
fit, so the metric operators can be checked against an exact SQL statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import bars as B
from barwright.operators import features as FT
from barwright.operators import metrics as M
from barwright.operators.splits import assign_split
from barwright.plans.bars import CANONICAL_BARS_SQL, NEXT_DAY_FEATURES_SQL, load_canonical
from barwright.session import checkpoint_root

MIN_TRAINING_ROWS = 100


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day feature rows that have a label."""
    return FT.next_day_features(load_canonical(spark, tables_dir)).where(F.col("target").isNotNull())


def class_weight_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the next-day label."""
    return M.class_weights(labelled_features(spark, tables_dir))


def stratified_split_table(spark: SparkSession, tables_dir: str, test_share: float = 0.3,
                           seed: int = 42) -> DataFrame:
    """Seeded train/test side of every labelled feature row, class shares kept."""
    checkpoint_root(spark)
    rows = labelled_features(spark, tables_dir).select("ticker", "timestamp", "target").checkpoint()
    return assign_split(rows, test_share, seed, label="target")


def random_split_table(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Seeded train/test side of every intraday row with a change."""
    checkpoint_root(spark)
    rows = (B.intraday_change_labels(load_canonical(spark, tables_dir))
            .where(F.col("change").isNotNull()).select("ticker", "timestamp", "winner").checkpoint())
    return assign_split(rows, test_share, seed)


def training_guard(features: DataFrame, bars: DataFrame, minimum: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Per ticker: labelled rows, class counts, and whether there are enough to train."""
    counts = (features.where(F.col("target").isNotNull()).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("labelled"),
                   F.sum((F.col("target") == 1).cast("long")).alias("positives"),
                   F.sum((F.col("target") == 0).cast("long")).alias("negatives")))
    tickers = bars.select("ticker").distinct()
    return (tickers.join(counts, "ticker", "left")
            .select("ticker", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("labelled", "positives", "negatives")],
                    (F.coalesce("labelled", F.lit(0)) >= minimum).alias("eligible")))


def training_guard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tickers have at least 100 labelled rows."""
    bars = load_canonical(spark, tables_dir)
    return training_guard(FT.next_day_features(bars), bars)


def _persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.persistence_predictions(FT.next_day_features(load_canonical(spark, tables_dir)))


def persistence_confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the persistence baseline."""
    return M.confusion_matrix(_persistence(spark, tables_dir))


def persistence_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of the persistence baseline."""
    return M.classification_report(_persistence(spark, tables_dir))


def persistence_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, positive rate and accuracy of the persistence baseline."""
    return M.prediction_summary(_persistence(spark, tables_dir))


def return_auc_exact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of today's return as a score of tomorrow's direction."""
    scored = _persistence(spark, tables_dir).select("score", F.col("actual").alias("label"))
    return M.roc_auc_exact(scored)


def return_auc_binned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucketed ROC area of the same score, within 0.01 of the exact value."""
    scored = _persistence(spark, tables_dir).select("score", F.col("actual").alias("label"))
    return M.roc_auc_binned(scored)


# --- The same results in SQL over views named after the tables -------------

_LABELLED = f"(SELECT * FROM ({NEXT_DAY_FEATURES_SQL}) f WHERE target IS NOT NULL)"

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT target, count(*) AS n FROM {_LABELLED} l GROUP BY target)
SELECT CAST(target AS INTEGER) AS target, CAST(n AS BIGINT) AS rows,
       (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight
FROM c
"""

TRAINING_GUARD_BY_TICKER_SQL = f"""
WITH t AS (SELECT DISTINCT ticker FROM ({CANONICAL_BARS_SQL}) c),
l AS (SELECT ticker, count(*) AS labelled, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS positives,
             sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS negatives FROM {_LABELLED} x GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(labelled, 0) AS BIGINT) AS labelled, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
       CAST(coalesce(negatives, 0) AS BIGINT) AS negatives, coalesce(labelled, 0) >= 100 AS eligible
FROM t LEFT JOIN l USING (ticker)
"""

_PERSISTENCE = f"""(SELECT target AS actual, CASE WHEN return > 0 THEN 1 ELSE 0 END AS predicted, return AS score
FROM {_LABELLED} l)"""

PERSISTENCE_CONFUSION_SQL = f"""
WITH g AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v)),
c AS (SELECT actual, predicted, count(*) AS n FROM {_PERSISTENCE} x GROUP BY ALL)
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (actual, predicted)
"""

PERSISTENCE_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*)::DOUBLE AS n,
    sum(CASE WHEN actual = 1 AND predicted = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
    sum(CASE WHEN actual = 0 AND predicted = 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
    sum(CASE WHEN actual = 1 AND predicted = 0 THEN 1 ELSE 0 END)::DOUBLE AS fn,
    sum(CASE WHEN actual = 0 AND predicted = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM {_PERSISTENCE} x),
m AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * (tn + fp) + p1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * (tn + fp) + r1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f0 * (tn + fp) + f1 * (tp + fn)) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""

PREDICTION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(coalesce(sum(predicted), 0) AS BIGINT) AS predicted_positive,
       CASE WHEN count(*) > 0 THEN sum(predicted)::DOUBLE / count(*) END AS positive_rate,
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_PERSISTENCE} x
"""

ROC_AUC_EXACT_SQL = f"""
WITH s AS (SELECT score, actual AS label FROM {_PERSISTENCE} x WHERE score IS NOT NULL),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""
