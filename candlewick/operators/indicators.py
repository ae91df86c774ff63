"""Staging, trailing-window features and the daily mart of the raw bar table.

All windows of one symbol share a single partition and order specification, so
Spark plans one exchange on the symbol, one sort and one ``Window`` node for
every average and the lag.  Work scales with the number of symbols: a daily
bar table adds at most one row per symbol and calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import means_of_parts, momentum_pct, split_close, trend_flag
from candlewick.schemas import MART_COLUMNS, MEAN, MEASURES, MOMENTUM, PRICE

SMA_SIZES = (5, 20, 50)
MOMENTUM_LAG = 5


def staged_prices(raw: DataFrame) -> DataFrame:
    """Staging view: symbol upper-cased (not trimmed), date and measures typed,
    load stamp dropped.  No filter and no de-duplication, so upper-casing may fold
    two raw keys onto one staged key."""
    return raw.select(
        F.upper("symbol").alias("symbol"),
        F.col("price_date").cast("date").alias("price_date"),
        *[F.col(c).cast(PRICE).alias(c) for c in MEASURES],
    )


def _feature_input(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.upper("symbol").alias("symbol"),
        F.col("price_date").cast("date").alias("price_date"),
        F.col("close").cast(PRICE).alias("close"),
        F.col("symbol").alias("_raw_symbol"),
        F.col("ingested_at").alias("_ingested_at"),
    )


def feature_order() -> list[Column]:
    """Row order inside a staged symbol: date, then raw symbol (binary), then close
    and load stamp with NULLs first.  Rows equal in all of these are identical
    for every output column, so their relative order does not matter."""
    return [F.col("price_date").asc(), F.col("_raw_symbol").asc(),
            F.col("close").asc_nulls_first(), F.col("_ingested_at").asc_nulls_first()]


def _symbol_window():
    return Window.partitionBy("symbol").orderBy(*feature_order())


def _feature_columns(sizes=SMA_SIZES, lag=MOMENTUM_LAG):
    """Two steps over one window specification (one exchange and one sort):
    running sums and count of the closes plus the lagged close, then the frame
    means from lags of the running values: (S_i - S_{i-n}) / (C_i - C_{i-n}).
    Each step is linear in the rows, unlike sliding ``avg`` frames that re-add
    every frame row for every row.  Closes are summed in two parts, so a junk
    close of any size neither fails the query nor spoils frames without it."""
    w = _symbol_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high, low = split_close(F.col("close"))
    sums = F.struct(F.coalesce(F.sum(high).over(running), F.lit(0)).alias("high"),
                    F.coalesce(F.sum(low).over(running), F.lit(0)).alias("low"), F.count("close").over(running).alias("count"))
    first = [sums.alias("_sums"), F.lag("close", lag).over(w).alias("_p")]

    def in_frame(n: int) -> Column:
        """The running values without what stood before the last ``n`` rows."""
        before = F.lag("_sums", n).over(w)
        left = {part: F.col("_sums")[part] - F.coalesce(before[part], F.lit(0)) for part in ("high", "low", "count")}
        return F.struct(left["high"].alias("high"), left["low"].cast("decimal(20,8)").alias("low"), left["count"].alias("count"))

    means = means_of_parts([in_frame(n) for n in sizes], MEAN)
    second = ([mean.alias(f"sma_{n}") for n, mean in zip(sizes, means)]
              + [momentum_pct(F.col("close"), F.col("_p")).cast(MOMENTUM).alias(f"momentum_{lag}d_pct")])
    return first, second


def price_features(raw: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Per staged symbol and row: 5-, 20- and 50-row trailing means of the close
    (NULL closes take a slot but not a share of the mean) and the 5-row momentum
    in percent.  Means are decimal(38,12), momentum decimal(38,13), both rounded
    half up.  A mean or momentum that does not fit its type is NULL (means from
    10^26, which closes below that never reach).  One output row per raw row."""
    first, second = _feature_columns()
    staged = _feature_input(raw).select("*", *first)
    extra = ["_raw_symbol", "_ingested_at"] if keep_order_columns else []
    return staged.select("symbol", "price_date", "close", *second, *extra)


def last_rows(raw: DataFrame, count: int = max(SMA_SIZES) - 1) -> DataFrame:
    """Each staged symbol's last ``count`` raw rows in feature order: all that the longest
    frame of the next row can reach."""
    latest_first = [F.col("price_date").desc(), F.col("symbol").desc(), F.col("close").cast(PRICE).desc_nulls_last(),
                    F.col("ingested_at").desc_nulls_last()]
    rank = F.row_number().over(Window.partitionBy(F.upper("symbol")).orderBy(*latest_first))
    return raw.withColumn("_rank", rank).where(F.col("_rank") <= count).drop("_rank")


def with_trend_flag(features: DataFrame) -> DataFrame:
    return features.withColumn("bull_signal_cross", trend_flag(F.col("sma_5"), F.col("sma_20")))


def price_mart_unsorted(raw: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """Mart rows without the final sort, for consumers that filter or aggregate."""
    mart = with_trend_flag(price_features(raw, keep_order_columns=True))
    extra = ["_raw_symbol", "_ingested_at"] if keep_order_columns else []
    return mart.select(*MART_COLUMNS, *extra)


def price_mart(raw: DataFrame) -> DataFrame:
    """Daily summary per symbol: features plus the bullish level flag, ordered by
    date, then symbol."""
    return price_mart_unsorted(raw).orderBy("price_date", "symbol")
