"""Model jobs: train, evaluate, save, load and apply direction classifiers.

Training inputs are checkpointed (reliable checkpoints in the shared folder)
before they are counted, split and fitted, so each input is computed once
and an executor loss during a fit recomputes nothing upstream. Models are
saved as MLlib pipelines with a JSON manifest. Jobs over a table folder keep
their models below ``<shared folder>/models/<name>/<folder key>``, where the
scoring jobs find them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions import utc_date, utc_today
from barwright.operators import bars as B
from barwright.operators import features as FT
from barwright.operators import grouped_forests as GF
from barwright.operators import metrics as M
from barwright.operators import models as MD
from barwright.operators import stats as S
from barwright.operators.joins import join_small
from barwright.operators.splits import assign_split
from barwright.plans.bars import load_canonical
from barwright.plans.evaluation import MIN_TRAINING_ROWS
from barwright.plans.ingest import ingest_vendor_bar_table
from barwright.schemas import PREDICTION_COLUMNS
from barwright.session import checkpoint_root, job_dir, table_home
from barwright.sources import storage
from barwright.sources.sinks import current_output, next_output, publish, write_parquet, write_sorted_csv
from barwright.sources.tables import read_table

log = logging.getLogger(__name__)



def model_home(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where the jobs over ``tables_dir`` keep the model called ``name``."""
    return table_home(spark, "models", name, tables_dir)


def _as_of(as_of: dt.date | str | None):
    if as_of is None:
        return utc_today()
    return F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)


def _predictions(scored: DataFrame, as_of, extra: list[str] = ()) -> DataFrame:
    return scored.select("timestamp", "ticker", "prediction", "probability",
                         F.col("return").alias("actual_return"), *extra, _as_of(as_of).alias("load_date"))


# --- next-day forest ----------------------------------------------------------


def next_day_split(spark: SparkSession, features: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Labelled rows with the ``side`` (train or test) that the next-day forest has them on."""
    checkpoint_root(spark)
    labelled = (features.where(F.col("target").isNotNull())
                .select("ticker", "timestamp", *FT.NEXT_DAY_FEATURES, "target").checkpoint())
    return assign_split(labelled, test_share, seed, label="target").checkpoint()


def train_next_day_forest(spark: SparkSession, features: DataFrame, model_path: str,
                          settings: MD.ForestSettings = MD.NEXT_DAY_FOREST, test_share: float = 0.3,
                          seed: int = 42, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Fit the next-day forest on all labelled rows, evaluate on a stratified hold-out, save it.

    Returns one row: ``accuracy, auc, n_train, n_test``, and keeps the feature
    importances beside the model. Fewer than ``min_rows`` labelled rows raise ``TrainingRefused`` and nothing is saved.
    """
    split = next_day_split(spark, features, test_share, seed)
    n = split.count()
    if n < min_rows:
        raise MD.TrainingRefused(f"{n} labelled rows, need at least {min_rows}")
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    n_test = test.count()
    model = MD.fit_forest(train, FT.NEXT_DAY_FEATURES, settings)
    importances = write_parquet(MD.feature_importances(spark, model, FT.NEXT_DAY_FEATURES), f"{model_path}/importances")
    log.info("feature importances of %s: %s", model_path, {r.feature: r.importance for r in importances.collect()})
    MD.save_model(spark, model, model_path, {
        "feature_columns": FT.NEXT_DAY_FEATURES, "model_type": "RandomForestClassifier",
        "n_estimators": settings.num_trees, "class_weight": "balanced"})
    metrics = MD.holdout_metrics(MD.score(model, test))
    return metrics.select("accuracy", "auc", F.lit(n - n_test).cast("long").alias("n_train"),
                          F.lit(n_test).cast("long").alias("n_test"))


def score_recent_bars(bars: DataFrame, model_path: str, as_of=None, n: int | None = 1000) -> DataFrame:
    """Score each ticker's newest ``n`` bars with the saved next-day forest.

    Features are computed within those bars only; every row with all ten
    features is scored, each ticker's last row included.
    """
    feats = FT.next_day_features(B.latest_bars_per_ticker(bars, n))
    return _predictions(MD.score(MD.load_model(model_path), feats), as_of)


def score_all_bars(bars: DataFrame, model_path: str, as_of=None) -> DataFrame:
    """Score every bar with complete features (a backfill of predictions)."""
    return _predictions(MD.score(MD.load_model(model_path), FT.next_day_features(bars)), as_of)


def ensure_next_day_model(spark: SparkSession, tables_dir: str) -> str:
    """Path of the saved next-day forest for a table folder, training it first if there is none."""
    path = model_home(spark, "next_day_forest", tables_dir)
    if not storage.exists(spark, f"{path}/manifest/_SUCCESS"):
        train_next_day_forest(spark, FT.next_day_features(load_canonical(spark, tables_dir)), path).collect()
    return path


def next_day_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save the next-day forest on all tickers' labelled rows."""
    path = model_home(spark, "next_day_forest", tables_dir)
    features = FT.next_day_features(load_canonical(spark, tables_dir))
    return train_next_day_forest(spark, features, path)


def next_day_forest_scores(spark: SparkSession, tables_dir: str, as_of=None, n: int = 1000) -> DataFrame:
    """Replace the prediction table with scores of each ticker's recent bars; also write a CSV."""
    model = ensure_next_day_model(spark, tables_dir)
    out = next_output(spark, table_home(spark, "outputs", "score_next_day_forest", tables_dir))
    preds = score_recent_bars(load_canonical(spark, tables_dir), model, as_of, n)
    table = write_parquet(preds, f"{out}/predictions")
    write_sorted_csv(table, f"{out}/predictions_csv", ["ticker", "timestamp"], single_file=False)
    publish(spark, out)
    return table


def all_bar_forest_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Write predictions of the saved next-day forest for every bar's features."""
    model = ensure_next_day_model(spark, tables_dir)
    out = job_dir(spark, "score_all_bars_forest")
    return write_parquet(score_all_bars(load_canonical(spark, tables_dir), model, as_of), f"{out}/predictions")


def next_day_forest_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the saved next-day forest over its hold-out rows, by probability decile."""
    model = ensure_next_day_model(spark, tables_dir)
    return M.calibration(MD.score(MD.load_model(model), next_day_holdout(spark, tables_dir)))


def next_day_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of a table folder that its next-day forest was not trained on."""
    split = next_day_split(spark, FT.next_day_features(load_canonical(spark, tables_dir)))
    return split.where(F.col("side") == "test").drop("side")


def next_day_importance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the next-day forest relies on each feature, and the hold-out accuracy lost without it."""
    path = ensure_next_day_model(spark, tables_dir)
    model = MD.load_model(path)
    drops = MD.accuracy_drops(model, next_day_holdout(spark, tables_dir), FT.NEXT_DAY_FEATURES)
    return (MD.feature_importances(spark, model, FT.NEXT_DAY_FEATURES).join(drops, "feature")
            .orderBy(F.col("importance").desc(), "feature"))


def next_day_outlook(bars: DataFrame, tickers: DataFrame, model: PipelineModel, as_of=None) -> DataFrame:
    """Each ticker's newest bar with its chance to rise, ranked; tickers without complete features come unranked.

    ``tickers`` (one row each) bounds the result, so the final ranking is small.
    """
    indicators = FT.indicators(join_small(bars, tickers, ["ticker"], "left_semi"))
    newest = indicators.where(F.col("target").isNull())  # only a ticker's last bar has no next-day label
    complete = newest.dropna(subset=FT.NEXT_DAY_FEATURES)
    chances = MD.score(model, complete).select("ticker", "probability", "prediction")
    place = F.row_number().over(Window.orderBy(F.col("probability").desc_nulls_last(), "ticker"))
    return newest.select("ticker", "timestamp", "close").join(chances, "ticker", "left").select(
        F.when(F.col("probability").isNotNull(), place).alias("rank"),
        "ticker", "timestamp", "close", "prediction", "probability", _as_of(as_of).alias("load_date"))


def next_day_outlook_table(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The daily run: upsert the vendor's bars, score each active ticker's newest one, publish the ranking."""
    model = MD.load_model(ensure_next_day_model(spark, tables_dir))
    bars = B.canonical_bars(ingest_vendor_bar_table(spark, tables_dir))
    watched = read_table(spark, tables_dir, "watchlist").where("active")
    tickers = watched.select(B.normalized_ticker().alias("ticker")).distinct()
    out = next_output(spark, table_home(spark, "outputs", "next_day_outlook", tables_dir))
    table = write_parquet(next_day_outlook(bars, tickers, model, as_of), f"{out}/outlook")
    publish(spark, out)
    return table


# --- same-day research forest ----------------------------------------------------


def research_same_day_forest(spark: SparkSession, bars: DataFrame, out_dir: str, as_of=None,
                             n: int | None = 1000, settings: MD.ForestSettings = MD.RESEARCH_FOREST) -> DataFrame:
    """Train the same-day forest on recent bars, score every row, and write the reports.

    ``return`` both feeds the model and defines the label, so near-perfect
    accuracy is a wiring check, not skill. Writes below ``out_dir``: the
    model, ``predictions`` (table and CSV), ``metrics`` (hold-out accuracy,
    auc, sizes), ``importances``, ``confusion`` (all scored rows),
    ``return_by_day_of_month`` and ``summary``. Returns the predictions.
    """
    checkpoint_root(spark)
    feats = FT.same_day_features(B.latest_bars_per_ticker(bars, n)).checkpoint()
    total = feats.count()
    if total == 0:
        raise MD.TrainingRefused("no feature rows to train on")
    split = assign_split(feats, 0.2, 42, label="target").checkpoint()
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    n_test = test.count()
    model = MD.fit_forest(train, FT.SAME_DAY_FEATURES, settings)
    MD.save_model(spark, model, out_dir, {
        "feature_columns": FT.SAME_DAY_FEATURES, "model_type": "RandomForestClassifier",
        "n_estimators": settings.num_trees, "class_weight": "balanced"})
    metrics = MD.holdout_metrics(MD.score(model, test)).select(
        "accuracy", "auc", F.lit(total - n_test).cast("long").alias("n_train"),
        F.lit(n_test).cast("long").alias("n_test"))
    write_parquet(metrics, f"{out_dir}/metrics")
    write_parquet(MD.feature_importances(spark, model, FT.SAME_DAY_FEATURES), f"{out_dir}/importances")
    preds = _predictions(MD.score(model, feats), as_of, [F.col("target").alias("actual_target")])
    preds = preds.select("timestamp", "ticker", "prediction", "probability", "actual_return",
                         "actual_target", "load_date")
    table = write_parquet(preds, f"{out_dir}/predictions")
    write_sorted_csv(table, f"{out_dir}/predictions_csv", ["ticker", "timestamp"], single_file=False)
    pairs = table.select(F.col("actual_target").alias("actual"), F.col("prediction").alias("predicted"),
                         "actual_return", "timestamp")
    write_parquet(M.confusion_matrix(pairs), f"{out_dir}/confusion")
    by_day = (pairs.where(F.col("actual_return").isNotNull())
              .groupBy(F.dayofmonth(utc_date("timestamp")).cast("int").alias("day_of_month"))
              .agg(F.count(F.lit(1)).alias("bars"), F.avg("actual_return").alias("mean_return")))
    write_parquet(by_day, f"{out_dir}/return_by_day_of_month")
    write_parquet(M.prediction_summary(pairs), f"{out_dir}/summary")
    return table


def research_forest_predictions(spark: SparkSession, tables_dir: str, as_of=None, n: int = 1000) -> DataFrame:
    """Run the research job over the stored bars; returns its predictions.

    Model, predictions and reports go to a new folder, current once all are complete."""
    out = next_output(spark, model_home(spark, "research_forest", tables_dir))
    table = research_same_day_forest(spark, load_canonical(spark, tables_dir), out, as_of, n)
    publish(spark, out)
    return table


def research_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importances of the research forest's eleven features, highest first."""
    home = model_home(spark, "research_forest", tables_dir)
    if not current_output(spark, home):
        research_forest_predictions(spark, tables_dir)
    out = current_output(spark, home)
    return spark.read.parquet(f"{out}/importances").orderBy(F.col("importance").desc(), "feature")


# --- logistic baseline ------------------------------------------------------------


def format_report(rows) -> str:
    """A classification report as aligned text, one line per label."""
    def num(v):
        return "" if v is None else f"{v:.4f}"

    lines = [f"{'':>12} {'precision':>9} {'recall':>9} {'f1':>9} {'support':>9}"]
    lines += [f"{r.label:>12} {num(r.precision):>9} {num(r.recall):>9} {num(r.f1):>9} {r.support:>9}" for r in rows]
    return "\n".join(lines)


def train_winner_logistic(spark: SparkSession, bars: DataFrame, model_path: str,
                          test_share: float = 0.2, seed: int = 42, print_report: bool = True) -> DataFrame:
    """Win rate, then a logistic model of the up-day label on the intraday change.

    The label is the sign of the feature, so a positive coefficient and
    accuracy near 1 are expected. The hold-out classification report is
    written beside the model and printed.
    """
    checkpoint_root(spark)
    rows = (B.intraday_change_labels(bars).where(F.col("change").isNotNull())
            .select("ticker", "timestamp", "change", "winner"))
    split = assign_split(rows, test_share, seed).checkpoint()
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    n_train, n_test = train.count(), test.count()
    classes = train.select("winner").distinct().count()
    if n_train < 2 or classes < 2:
        raise MD.TrainingRefused(f"{n_train} training rows in {classes} class(es)")
    model = MD.fit_logistic(train)
    MD.save_model(spark, model, model_path, {"feature_columns": ["change"], "model_type": "LogisticRegression"})
    scored = MD.score(model, test)
    report = M.classification_report(scored.select(F.col("winner").alias("actual"),
                                                   F.col("prediction").alias("predicted")))
    report_table = write_parquet(report, f"{model_path}/holdout_report")
    text = format_report(report_table.collect())
    log.info("hold-out classification report\n%s", text)
    if print_report:
        print(text)
    lr = model.stages[-1]
    accuracy = scored.agg(F.avg((F.col("winner") == F.col("prediction")).cast("double"))).first()[0]
    return S.win_rate(bars).select(
        "up_days", "other_days", "win_rate_pct",
        F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
        F.lit(accuracy).cast("double").alias("accuracy"),
        F.lit(float(lr.coefficients[0])).alias("coefficient"), F.lit(float(lr.intercept)).alias("intercept"))


def score_winner_logistic(bars: DataFrame, model_path: str, as_of=None) -> DataFrame:
    """Score every bar with a change using the saved logistic baseline."""
    rows = bars.select("ticker", "timestamp", "open", "close", "volume",
                       (F.col("close") - F.col("open")).alias("change")).where(F.col("change").isNotNull())
    scored = MD.score(MD.load_model(model_path), rows)
    return scored.select("ticker", "timestamp", "open", "close", "volume", "change", "prediction",
                         "probability", _as_of(as_of).alias("load_date"))


def winner_logistic_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate and the logistic baseline, saved where the scorer loads it."""
    path = model_home(spark, "winner_logistic", tables_dir)
    return train_winner_logistic(spark, load_canonical(spark, tables_dir), path)


def winner_logistic_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Append scores of all bars to the prediction log and write this run's scores as CSV."""
    path = model_home(spark, "winner_logistic", tables_dir)
    bars = load_canonical(spark, tables_dir)
    if not storage.exists(spark, f"{path}/manifest/_SUCCESS"):
        train_winner_logistic(spark, bars, path).collect()
    scores = score_winner_logistic(bars, path, as_of).checkpoint()
    scores.write.mode("append").parquet(f"{path}/prediction_log")
    out = job_dir(spark, "score_winner_logistic")
    write_sorted_csv(scores, f"{out}/scores_csv", ["ticker", "timestamp"], single_file=False)
    return scores


# --- many models ----------------------------------------------------------------


def per_ticker_forests(spark: SparkSession, features: DataFrame, out_dir: str,
                       settings: MD.ForestSettings = MD.NEXT_DAY_FOREST, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """One next-day forest per ticker with at least ``min_rows`` labelled rows.

    Splits are stratified within each ticker. All forests are grown in one job and saved as tables of nodes under
    ``out_dir/models/ticker=<ticker>``; ``score_ticker_forests`` applies them. Returns one row per trained ticker.
    """
    checkpoint_root(spark)
    labelled = features.where(F.col("target").isNotNull()).select(
        "ticker", "timestamp", *FT.NEXT_DAY_FEATURES, "target",
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("_rows")).checkpoint()
    eligible = labelled.where(F.col("_rows") >= min_rows).drop("_rows")
    split = assign_split(eligible, 0.3, 42, label="target", group=["ticker"]).checkpoint()
    forests = GF.fit_forests(split.where("side = 'train'"), "ticker", FT.NEXT_DAY_FEATURES, settings)
    forests.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(f"{out_dir}/models")
    scored = score_ticker_forests(split.where("side = 'test'"), f"{out_dir}/models")
    sizes = split.groupBy("ticker").agg(F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "test").alias("n_test"))
    return M.accuracy_and_auc_by(scored, "ticker").join(sizes, "ticker").select("ticker", "accuracy", "auc", "n_train", "n_test")


def score_ticker_forests(features: DataFrame, models: str) -> DataFrame:
    """Rows of next-day features, scored by their own ticker's saved forest; tickers without one are left out."""
    forests = features.sparkSession.read.schema(f"{GF.NODES}, ticker string").parquet(models)
    return GF.score_forests(features, forests, "ticker", FT.NEXT_DAY_FEATURES)


def per_ticker_forest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of one next-day forest per eligible ticker."""
    out = job_dir(spark, "per_ticker_forests")
    features = FT.next_day_features(load_canonical(spark, tables_dir))
    return write_parquet(per_ticker_forests(spark, features, out), f"{out}/scores")


def score_months(spark: SparkSession, features: DataFrame, use: Callable[[dt.date, int, DataFrame], object],
                 settings: MD.ForestSettings = MD.NEXT_DAY_FOREST, warmup_months: int = 3,
                 min_rows: int = MIN_TRAINING_ROWS, max_concurrent: int | None = None) -> list:
    """Train on all months before each month, score that month, for every month after the warm-up.

    Each ticker's last row before the test month is left out of training,
    because its label looks into the test month. Returns what
    ``use(month, training rows, scored rows)`` returns for each month with enough training rows.
    """
    checkpoint_root(spark)
    labelled = (features.where(F.col("target").isNotNull())
                .select("ticker", "timestamp", *FT.NEXT_DAY_FEATURES, "target")
                .withColumn("month", F.trunc(utc_date("timestamp"), "month"))
                .withColumn("next_month", F.lead("month").over(Window.partitionBy("ticker").orderBy("timestamp")))
                .checkpoint())
    months = [r.month for r in labelled.select("month").distinct().orderBy("month").collect()]

    def evaluate(month: dt.date):
        train = labelled.where(F.col("next_month") < F.lit(month))
        n_train = train.count()
        if n_train < min_rows:
            return None
        test = labelled.where(F.col("month") == F.lit(month))
        return use(month, n_train, MD.score(MD.fit_forest(train, FT.NEXT_DAY_FEATURES, settings), test))

    return [r for r in MD.run_concurrently(evaluate, months[warmup_months:], max_concurrent) if r]


def walk_forward(spark: SparkSession, features: DataFrame, settings: MD.ForestSettings = MD.NEXT_DAY_FOREST,
                 **options) -> DataFrame:
    """Out-of-sample accuracy and ROC area per month; further ``options`` are those of ``score_months``."""
    def measure(month: dt.date, n_train: int, scored: DataFrame):
        m = MD.holdout_metrics(scored).first()
        return (month, n_train, scored.count(), m.accuracy, m.auc)

    results = score_months(spark, features, measure, settings, **options)
    return spark.createDataFrame(results, "month date, n_train long, n_test long, accuracy double, auc double")


def walk_forward_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly out-of-sample accuracy and ROC area of the next-day forest."""
    features = FT.next_day_features(load_canonical(spark, tables_dir))
    out = job_dir(spark, "walk_forward_evaluation")
    return write_parquet(walk_forward(spark, features), f"{out}/months")


def backtest(bars: DataFrame, scores: DataFrame) -> DataFrame:
    """Daily mean return of the tickers predicted to rise, beside that of all tickers, and both compounded.

    ``scores`` holds ``ticker, timestamp, probability``. A score's outcome is the return of the ticker's
    next bar; scores without one are left out, and a day without a predicted rise earns 0.
    """
    following = F.lead("return").over(Window.partitionBy("ticker").orderBy("timestamp"))
    outcomes = FT.indicators(bars).select("ticker", "timestamp", following.alias("outcome")).where("outcome IS NOT NULL")
    rise = F.col("probability") > 0.5
    daily = (scores.join(outcomes, ["ticker", "timestamp"]).groupBy(utc_date("timestamp").alias("date"))
             .agg(F.count("*").alias("tickers"), F.count(F.when(rise, 1)).alias("held"),
                  F.avg("outcome").alias("market_return"),
                  F.coalesce(F.avg(F.when(rise, F.col("outcome"))), F.lit(0.0)).alias("strategy_return")))
    so_far = Window.orderBy("date")  # one row per day
    return daily.select("*", F.product(1 + F.col("market_return")).over(so_far).alias("market_growth"),
                        F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_growth"))


def walk_forward_backtest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily result of following forests trained on earlier months only."""
    bars, out = load_canonical(spark, tables_dir), job_dir(spark, "walk_forward_backtest")

    def keep(month: dt.date, n_train: int, scored: DataFrame) -> str:
        path = f"{out}/scores/{month}"
        scored.select("ticker", "timestamp", "probability").write.parquet(path)
        return path

    paths = score_months(spark, FT.next_day_features(bars), keep)
    scores = (spark.read.parquet(*paths) if paths
              else spark.createDataFrame([], "ticker string, timestamp timestamp, probability double"))
    return backtest(bars, scores)
