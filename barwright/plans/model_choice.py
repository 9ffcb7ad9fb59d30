"""Choosing the kind of next-day model by the newest days, which no candidate has seen."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions import utc_date
from barwright.operators import features as FT
from barwright.operators import metrics as M
from barwright.operators import models as MD
from barwright.plans.bars import load_canonical
from barwright.plans.evaluation import MIN_TRAINING_ROWS
from barwright.plans.models import model_home
from barwright.session import checkpoint_root
from barwright.sources.sinks import next_output, publish

#: How to fit each kind of model on labelled feature rows.
CANDIDATES: dict[str, Callable[[DataFrame], PipelineModel]] = {
    "forest": lambda rows: MD.fit_forest(rows, FT.NEXT_DAY_FEATURES, MD.NEXT_DAY_FOREST),
    "logistic": lambda rows: MD.fit_logistic(rows, FT.NEXT_DAY_FEATURES, "target"),
    "research_forest": lambda rows: MD.fit_forest(rows, FT.NEXT_DAY_FEATURES, replace(MD.NEXT_DAY_FOREST, num_trees=300, max_depth=8)),
}


def newest_days_split(rows: DataFrame, test_share: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, divided at the earliest day from which on there are at most ``test_share`` of all rows.

    Each ticker's last row before that day is in neither, because its label may look past it."""
    dated = rows.withColumn("_day", utc_date("timestamp"))
    # One row per day, so a single task can add them up.
    newest_first = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0)
    days = dated.groupBy("_day").count().withColumn("since", F.sum("count").over(newest_first))
    start = days.where(F.col("since") <= F.lit(test_share) * rows.count() + 1e-6).agg(F.min("_day")).first()[0]
    if start is None:
        before, test = dated, dated.where(F.lit(False))
    else:
        before, test = dated.where(F.col("_day") < F.lit(start)), dated.where(F.col("_day") >= F.lit(start))
    back = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("timestamp")))
    return before.withColumn("_back", back).where("_back > 1").drop("_back", "_day"), test.drop("_day")


def choose_model(spark: SparkSession, features: DataFrame, model_path: str,
                 candidates: dict[str, Callable[[DataFrame], PipelineModel]] = CANDIDATES) -> DataFrame:
    """Fit every candidate on the older days and score the newest ones, beside the forecast that tomorrow repeats today.

    The candidate with the greatest ROC area, then accuracy, then first name is fitted again on all rows and saved at ``model_path``. Returns
    ``model, n_train, n_test, accuracy, auc, chosen``. Fewer than 100 training rows raise ``TrainingRefused``."""
    checkpoint_root(spark)
    rows = features.where("target is not null").select("ticker", "timestamp", "return", *FT.NEXT_DAY_FEATURES, "target").checkpoint()
    train, test = (side.checkpoint() for side in newest_days_split(rows))
    n_train, n_test = train.count(), test.count()
    if n_train < MIN_TRAINING_ROWS:
        raise MD.TrainingRefused(f"{n_train} training rows, need at least {MIN_TRAINING_ROWS}")

    def measure(name: str) -> tuple:
        return (name, *MD.holdout_metrics(MD.score(candidates[name](train), test)).first())

    found = MD.run_concurrently(measure, sorted(candidates))
    best = max(found, key=lambda row: (row[2] is not None, row[2] or 0, row[1] or 0))[0]  # of equals, the first
    model = candidates[best](rows)
    MD.save_model(spark, model, model_path, {"feature_columns": FT.NEXT_DAY_FEATURES, "model_type": type(model.stages[-1]).__name__, "candidate": best})
    naive = M.persistence_predictions(test)
    accuracy = naive.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    auc = M.roc_auc_exact(naive.select("score", F.col("actual").alias("label"))).first().auc if n_test else None
    report = [(name, n_train, n_test, *scores, name == best) for name, *scores in found] + [("persistence", n_train, n_test, accuracy, auc, False)]
    return spark.createDataFrame(report, "model string, n_train long, n_test long, accuracy double, auc double, chosen boolean")


def next_day_model_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the kinds of next-day model and save the best one beside the model in use."""
    out = next_output(spark, model_home(spark, "next_day_candidate", tables_dir))
    report = choose_model(spark, FT.next_day_features(load_canonical(spark, tables_dir)), out)
    publish(spark, out)
    return report
