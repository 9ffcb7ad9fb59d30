"""Direction classifiers with MLlib: random forests and a one-feature logistic baseline.

Models are ``PipelineModel``s (feature assembly + estimator), so the feature
order is saved with the model. A manifest beside the model records the
feature columns and settings. Scoring is ``transform`` on the cluster; the
probability of class 1 is read from the probability vector with
``vector_to_array``, and the predicted class is 1 exactly when that
probability is above 0.5.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.operators import metrics as M

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings. ``feature_subset`` is the number of features tried per split."""

    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    feature_subset: str = "3"
    min_instances_per_node: int = 2
    max_bins: int = 64
    max_memory_mb: int = 512


NEXT_DAY_FOREST = ForestSettings()
RESEARCH_FOREST = ForestSettings(num_trees=300, max_depth=8, min_instances_per_node=1)


class TrainingRefused(ValueError):
    """Raised when there are too few labelled rows (or classes) to train on."""


def forest_pipeline(features: list[str], settings: ForestSettings, label: str = "target",
                    weight: str | None = "weight") -> Pipeline:
    """Feature assembly and a random forest, weighted by ``weight`` when given."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=settings.num_trees, maxDepth=settings.max_depth,
        seed=settings.seed, featureSubsetStrategy=settings.feature_subset,
        minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins,
        maxMemoryInMB=settings.max_memory_mb, cacheNodeIds=True)
    if weight:
        forest.setWeightCol(weight)
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, features: list[str], settings: ForestSettings,
               label: str = "target") -> PipelineModel:
    """Fit a forest with balanced class weights computed over ``train``."""
    return forest_pipeline(features, settings, label).fit(M.with_class_weight(train, label))


def fit_logistic(train: DataFrame, features: str | list[str] = "change", label: str = "winner") -> PipelineModel:
    """L2 logistic regression with intercept and no scaling, penalty matching ``C = 1``.

    The penalty ``0.5 * |w|^2 + C * sum(loss)`` equals MLlib's
    ``mean(loss) + regParam / 2 * |w|^2`` with ``regParam = 1 / (C * n)``.
    """
    n = train.count()
    assembler = VectorAssembler(inputCols=[features] if isinstance(features, str) else features, outputCol="features",
                                handleInvalid="error")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=200, tol=1e-10)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` (1 when probability > 0.5).

    A model trained on class 0 alone gives class 1 the probability 0.
    """
    out = model.transform(rows)
    p = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction") if c in out.columns]
    return (out.withColumn("_p", p).drop(*drop)
            .withColumn("probability", F.col("_p"))
            .withColumn("prediction", (F.col("_p") > 0.5).cast("int")).drop("_p"))


def holdout_metrics(scored: DataFrame, label: str = "target") -> DataFrame:
    """Accuracy and exact ROC area of scored rows: one row ``accuracy, auc``."""
    return M.accuracy_and_auc(scored, "probability", label, "prediction")


def feature_importances(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Normalised impurity importance per feature, highest first."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, values)]
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.col("importance").desc(), F.col("feature")))


def numbered(rows: DataFrame, *order) -> DataFrame:
    """Rows with ``_n``, their place from 0 in the given order.

    The sort is range-partitioned; only one count per partition is gathered to turn places within a
    partition into places overall.
    """
    placed = (rows.orderBy(*order).withColumn("_part", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id() % (1 << 33)).checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_part").withColumn("_n", F.col("_start") + F.col("_at"))
            .drop("_part", "_at", "_start"))


def accuracy_drops(model: PipelineModel, holdout: DataFrame, features: list[str], label: str = "target",
                   seed: int = 42) -> DataFrame:
    """Per feature, the accuracy lost on ``holdout`` when that feature's values are shuffled among all its rows.

    Needs the columns ``ticker`` and ``timestamp``. Each row is paired with one other row by a seeded
    permutation and scored once as it is and once per feature with that feature taken from the other row.
    """
    rows = numbered(holdout.select(*features, label, "ticker", "timestamp"), "ticker", "timestamp")
    shuffled = numbered(holdout.select(*features, "ticker", "timestamp"),
                        F.xxhash64(F.lit("shuffle"), F.lit(seed), "ticker", "timestamp"), "ticker", "timestamp")
    other = shuffled.select("_n", F.struct(*features).alias("_other"))
    variants = rows.join(other, "_n").withColumn("feature", F.explode(F.array(*[F.lit(f) for f in ["", *features]])))
    mixed = variants.select("feature", label, *[
        F.when(F.col("feature") == f, F.col("_other")[f]).otherwise(F.col(f)).alias(f) for f in features])
    accuracy = score(model, mixed).groupBy("feature").agg(
        F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"))
    whole = accuracy.where("feature = ''").select(F.col("accuracy").alias("_whole"))
    return (accuracy.where("feature <> ''").join(F.broadcast(whole))
            .select("feature", (F.col("_whole") - F.col("accuracy")).alias("accuracy_drop")))


def save_model(spark: SparkSession, model: PipelineModel, path: str, manifest: dict) -> None:
    """Save the pipeline and a one-row JSON manifest beside it."""
    model.write().overwrite().save(f"{path}/model")
    (spark.createDataFrame([(json.dumps(manifest),)], "value string")
     .coalesce(1).write.mode("overwrite").text(f"{path}/manifest"))


def load_model(path: str) -> PipelineModel:
    """The pipeline saved by ``save_model`` under ``path``."""
    return PipelineModel.load(f"{path}/model")


def load_manifest(spark: SparkSession, path: str) -> dict:
    """The manifest saved beside a model."""
    return json.loads(spark.read.text(f"{path}/manifest").first()[0])


def run_concurrently(fn, items: list, max_workers: int | None = None) -> list:
    """Run independent Spark jobs from driver threads; Spark schedules their tasks together.

    The default concurrency is the cluster's parallelism, capped at 16 threads.
    """
    if not items:
        return []
    if max_workers is None:
        from pyspark import SparkContext

        sc = SparkContext.getOrCreate()
        max_workers = min(16, sc.defaultParallelism)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(items)))) as pool:
        return list(pool.map(fn, items))
