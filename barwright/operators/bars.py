"""Cleaning, selecting and labelling daily bars.

The canonical bar series has exactly one row per (ticker, UTC day), stamped
at UTC midnight. Collapsing duplicates is a ``groupBy`` on that fine-grained
key with a ``max(struct(...))`` aggregate, which Spark computes partially on
the map side, so no key can concentrate a large share of rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions import parse_timestamp, utc_date, utc_midnight
from barwright.schemas import BAR_COLUMNS
from barwright.sources.tables import bars_nan_as_null


def collapse_daily(bars: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One whole row per (ticker, UTC date), stamped at that date's midnight.

    The kept row is the greatest by ``order`` (default: timestamp, then close,
    open and volume), with NULL lowest: struct ordering in Spark puts NULL
    fields first, so ``max(struct(...))`` picks exactly that row.
    """
    order = order or ["timestamp", "close", "open", "volume"]
    keyed = bars.withColumn("_day", utc_date("timestamp"))
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_{c}") for c in ("open", "close", "volume")]))
    return (
        keyed.groupBy("ticker", "_day")
        .agg(best.alias("_best"))
        .select(
            "ticker",
            utc_midnight("_day").alias("timestamp"),
            F.col("_best._open").alias("open"),
            F.col("_best._close").alias("close"),
            F.col("_best._volume").alias("volume"),
        )
    )


def canonical_bars(bar_store: DataFrame) -> DataFrame:
    """Clean stored bars: NaN as NULL, one bar per ticker and UTC day at midnight.

    Repeated rows are collapsed by a partial aggregation before anything is
    shuffled, so even a day stored a million times moves as one row per map
    task; the per-ticker windows downstream then shuffle only the clean bars.
    Idempotent: applied to its own output it returns the same rows.
    """
    return collapse_daily(bars_nan_as_null(bar_store.select(*BAR_COLUMNS)))


def latest_bars_per_ticker(bars: DataFrame, n: int | None = 1000) -> DataFrame:
    """The ``n`` newest bars of every ticker (all of them if fewer, or if ``n`` is None).

    ``row_number() <= n`` over a per-ticker window lets Spark plan a
    ``WindowGroupLimit`` below the shuffle, so each task forwards at most
    ``n`` rows per ticker.
    """
    if n is None:
        return bars
    w = Window.partitionBy("ticker").orderBy(F.col("timestamp").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_bars_global(bars: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` newest bars of the whole table, ties by ticker (a top-k: ``TakeOrderedAndProject``)."""
    return bars.orderBy(F.col("timestamp").desc(), F.col("ticker").asc()).limit(n)


def normalized_ticker(c: str = "ticker"):
    """A configured ticker as compared with stored ones: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def watchlist_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of the active watchlist tickers (``active`` true; NULL counts as inactive).

    The watchlist holds one row per configured ticker, so it is small and the
    planner broadcasts it when its measured size allows; the semi join never
    multiplies bar rows.
    """
    active = watchlist.where(F.col("active")).select(normalized_ticker().alias("ticker")).distinct()
    return bars.join(active, "ticker", "left_semi")


def intraday_change_labels(bars: DataFrame) -> DataFrame:
    """Intraday change ``close - open`` and the up-day label (1 if close > open, else 0)."""
    return bars.select(
        "ticker", "timestamp", "open", "close",
        (F.col("close") - F.col("open")).alias("change"),
        F.when(F.col("close") > F.col("open"), 1).otherwise(0).cast("int").alias("winner"),
    )


def conform_columns(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased; checks the columns a feature job needs.

    Requires ``timestamp`` and either ``return`` or both ``open`` and
    ``close``; a supplied ``return`` or ``target`` column is kept as it is.
    Raises ``ValueError`` otherwise. A text ``timestamp`` is parsed, and text
    that is not a time fails the job.
    """
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"columns collide after normalising: {names}")
    conformed = df.toDF(*names)
    if "timestamp" not in names:
        raise ValueError("a timestamp column is required")
    if "return" not in names and not {"open", "close"} <= set(names):
        raise ValueError("either a return column or both open and close are required")
    if dict(conformed.dtypes)["timestamp"] == "string":
        conformed = conformed.withColumn("timestamp", parse_timestamp("timestamp"))
    return conformed
