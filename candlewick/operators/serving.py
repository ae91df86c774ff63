"""Read-side queries over the mart and the raw bar table: dashboards, rankings,
coverage and gap reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import feature_order, price_features, price_mart_unsorted
from candlewick.schemas import MART_COLUMNS

DASHBOARD_DAYS = 90


def raw_vs_features(raw: DataFrame) -> DataFrame:
    """Raw close beside the 20-row mean and momentum of the same symbol and day.
    The raw symbol is compared as stored with the upper-cased feature symbol, so
    lower-case raw rows find no partner; repeats on either side multiply."""
    features = price_features(raw).select(
        F.col("symbol").alias("f_symbol"), F.col("price_date").alias("f_date"),
        "sma_20", "momentum_5d_pct")
    r = raw.select("symbol", "price_date", F.col("close").alias("raw_close"))
    joined = r.join(features, (r.symbol == features.f_symbol) & (r.price_date == features.f_date))
    return joined.select("symbol", "price_date", "raw_close", "sma_20", "momentum_5d_pct") \
        .orderBy(F.desc("price_date"))


def default_trend_symbol(raw: DataFrame) -> DataFrame:
    """One-row frame: the symbol with the most mart rows, ties to the smallest.  The
    mart has one row per raw row under the upper-cased symbol, so this is counted
    on the raw table without computing any window."""
    return (raw.groupBy(F.upper("symbol").alias("symbol")).count()
            .orderBy(F.desc("count"), F.asc("symbol")).limit(1).select("symbol"))


def symbol_trend(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """One symbol's mart rows, newest first.  The symbol is compared exactly with
    the mart's upper-case symbol; as a filter on the window's partition key it
    is applied before the window."""
    mart = price_mart_unsorted(raw)
    if symbol is None:
        wanted = default_trend_symbol(raw).scalar()
    else:
        wanted = F.lit(symbol)
    return mart.where(F.col("symbol") == wanted).orderBy(F.desc("price_date"))


def dashboard_series(raw: DataFrame, symbols: list[str] | None = None,
                     lo: _dt.date | str | None = None, hi: _dt.date | str | None = None) -> DataFrame:
    """Mart rows behind the price, momentum and signal charts.  The date filter is
    applied to the finished mart, so every window keeps its full history; the
    symbol filter is on the window's partition key, which Catalyst may push below
    the window."""
    mart = price_mart_unsorted(raw)
    hi_col = F.lit(hi).cast("date") if hi is not None else raw.select(F.max("price_date")).scalar()
    lo_col = F.lit(lo).cast("date") if lo is not None else F.date_sub(hi_col, DASHBOARD_DAYS - 1)
    out = mart
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.where((F.col("price_date") >= lo_col) & (F.col("price_date") <= hi_col))


def mart_preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` mart rows for a quick look; no order is promised.  The mart is built for
    the symbols of some ``n`` bars only, which have that many rows between them."""
    some = F.broadcast(raw.limit(n).select(F.upper("symbol").alias("_some")).distinct())
    return price_mart_unsorted(raw.join(some, F.upper("symbol").eqNullSafe(F.col("_some")), "left_semi")).limit(n)


def bull_cross_events(raw: DataFrame) -> DataFrame:
    """Rows where a symbol's bullish level flag differs from the row before it:
    'up' for 0 to 1, 'down' for 1 to 0.  A symbol's first row is never an event.
    The lag runs over the same partitioning and order as the features, so it adds
    no exchange."""
    mart = price_mart_unsorted(raw, keep_order_columns=True)
    w = Window.partitionBy("symbol").orderBy(*feature_order())
    prev = F.lag("bull_signal_cross").over(w)
    flagged = mart.withColumn("_prev", prev)
    return (flagged.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("bull_signal_cross")))
            .select("symbol", "price_date", "close",
                    F.when(F.col("bull_signal_cross") == 1, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def latest_signal_per_symbol(raw: DataFrame) -> DataFrame:
    """Each symbol's last mart row in feature order: the row with no row after it.
    The ``lead`` runs over the features' own partitioning and order, so it needs
    no further exchange or sort."""
    mart = price_mart_unsorted(raw, keep_order_columns=True)
    w = Window.partitionBy("symbol").orderBy(*feature_order())
    last = mart.withColumn("_next", F.lead(F.lit(1)).over(w))
    return last.where(F.col("_next").isNull()).select(*MART_COLUMNS)


def daily_market_breadth(raw: DataFrame) -> DataFrame:
    """Per day: mart rows, rows with the bullish flag, their share and the mean of
    the non-NULL momentum values."""
    mart = price_mart_unsorted(raw)
    return mart.groupBy("price_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bull_signal_cross").cast("long").alias("bull_rows"),
        F.avg("momentum_5d_pct").cast("double").alias("avg_momentum_pct"),
    ).select("price_date", "rows", "bull_rows",
             (F.col("bull_rows") / F.col("rows")).cast("double").alias("bull_share"),
             "avg_momentum_pct")


def momentum_leaders(raw: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` symbols by 5-day momentum on each day.  The rank filter sits right
    on the window, so Spark applies a per-partition group limit before the
    exchange and a busy day never ships more than ``k`` rows per map task."""
    mart = price_mart_unsorted(raw).where(F.col("momentum_5d_pct").isNotNull())
    w = Window.partitionBy("price_date").orderBy(F.desc("momentum_5d_pct"), F.asc("symbol"))
    ranked = mart.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("price_date", F.col("rank").cast("int").alias("rank"), "symbol", "close",
                         "momentum_5d_pct")


def symbol_coverage(raw: DataFrame) -> DataFrame:
    """Per raw symbol (case kept): date span, rows, distinct dates, missing days
    inside the span, NULL closes and the latest load stamp."""
    per_day = raw.groupBy("symbol", "price_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.max("ingested_at").alias("last_ingested_at"))
    agg = per_day.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("n").cast("long").alias("rows"),
        F.count("price_date").alias("distinct_dates"),
        F.sum("null_close").cast("long").alias("null_close_rows"),
        F.max("last_ingested_at").alias("last_ingested_at"))
    return agg.select(
        "symbol", "first_date", "last_date", "rows", "distinct_dates",
        (F.datediff("last_date", "first_date") + 1 - F.col("distinct_dates")).cast("long").alias("missing_days"),
        "null_close_rows", "last_ingested_at")


def price_date_gaps(raw: DataFrame) -> DataFrame:
    """Maximal runs of calendar days with no row inside each raw symbol's span."""
    days = raw.select("symbol", "price_date").where(F.col("price_date").isNotNull()).distinct()
    w = Window.partitionBy("symbol").orderBy("price_date")
    nxt = days.withColumn("_next", F.lead("price_date").over(w))
    gaps = nxt.where(F.datediff("_next", "price_date") > 1)
    return gaps.select(
        "symbol",
        F.date_add("price_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "price_date") - 1).cast("int").alias("gap_days"))


def stale_symbols(raw: DataFrame, max_days: int = 7) -> DataFrame:
    """Raw symbols (case kept) whose latest bar is more than ``max_days`` days older
    than the latest bar of the whole table: delisted coins or broken vendor feeds.
    One aggregate per symbol; the table's latest date is a scalar subquery."""
    latest = raw.select(F.max("price_date")).scalar()
    per_symbol = raw.groupBy("symbol").agg(F.max("price_date").alias("last_date"))
    behind = F.datediff(latest, F.col("last_date")).cast("int")
    return per_symbol.select("symbol", "last_date", behind.alias("days_behind")).where(F.col("days_behind") > max_days)


def price_candles(raw: DataFrame, period: str = "week") -> DataFrame:
    """Open, high, low, close and volume per upper-cased symbol and ``'week'`` (from
    Monday) or ``'month'``.

    Per symbol and day the row loaded last counts, so repeated rows change nothing.  NULL
    cells are passed over.  Both steps are plain aggregates that combine before the shuffle.
    """
    if period not in ("week", "month"):
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    latest = F.max(F.struct("ingested_at", F.col("symbol").alias("raw_symbol"), "close", "open", "high", "low", "volume"))
    days = raw.groupBy(F.upper("symbol").alias("staged"), "price_date").agg(latest.alias("bar")).select(
        F.col("staged").alias("symbol"), "price_date", "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume")
    return days.groupBy("symbol", F.trunc("price_date", period).alias("period_start")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("price_date"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("price_date"))).alias("close"),
        F.sum("volume").alias("volume"))
