"""Studies of returns and of the bullish flag over the daily mart.

All of them reuse the partitioning and row order of the price features, so looking at
neighbouring rows costs no further exchange or sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import momentum_pct
from candlewick.operators.history import DEFAULT_AS_OF, versions_at
from candlewick.operators.indicators import MOMENTUM_LAG, feature_order, price_mart_unsorted


def _by_symbol():
    return Window.partitionBy("symbol").orderBy(*feature_order())


def _return_pct(close: Column, previous: Column) -> Column:
    """Percent change as a double, also where it is too large for a momentum value."""
    rough = F.try_divide((close.cast("double") - previous.cast("double")) * 100, previous.cast("double"))
    return F.coalesce(momentum_pct(close, previous).cast("double"), rough)


def symbol_return_stats(raw: DataFrame, last_rows: int | None = None) -> DataFrame:
    """Per symbol: latest date, and number, mean and sample standard deviation of the
    row-to-row close returns in percent.

    Rows count, not days.  With ``last_rows`` only the returns of each symbol's last rows
    count; the first of them is still compared with the row before it.
    """
    w = _by_symbol()
    change = _return_pct(F.col("close"), F.lag("close").over(w))
    if last_rows is not None:
        if last_rows < 1:
            raise ValueError("last_rows must be at least 1")
        change = F.when(F.lead(F.lit(1), last_rows).over(w).isNull(), change)
    returns = price_mart_unsorted(raw, keep_order_columns=True).select("symbol", "price_date", change.alias("_return"))
    return returns.groupBy("symbol").agg(
        F.max("price_date").alias("last_date"), F.count("_return").alias("returns"),
        F.avg("_return").alias("mean_return_pct"), F.stddev_samp("_return").alias("stddev_return_pct"))


def signal_forward_returns(raw: DataFrame) -> DataFrame:
    """Per symbol and value of the bullish flag: rows, rows whose close five rows later is
    known, the mean change to that close in percent, and the share of rises among them."""
    forward = F.lead(f"momentum_{MOMENTUM_LAG}d_pct", MOMENTUM_LAG).over(_by_symbol()).cast("double")
    rows = price_mart_unsorted(raw, keep_order_columns=True).select("symbol", "bull_signal_cross", forward.alias("_forward"))
    return rows.groupBy("symbol", "bull_signal_cross").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_forward").alias("measured"),
        F.avg("_forward").alias("mean_forward_pct"),
        F.avg((F.col("_forward") > 0).cast("double")).alias("up_share"))


def _last_of_day(raw: DataFrame, prefix: str) -> DataFrame:
    """Flag and close of the last mart row of every symbol and date."""
    following = F.lead("price_date").over(_by_symbol())
    mart = price_mart_unsorted(raw, keep_order_columns=True).withColumn("_following", following)
    return mart.where(~F.col("_following").eqNullSafe(F.col("price_date"))).select(
        "symbol", "price_date", F.col("bull_signal_cross").alias(f"{prefix}_signal"), F.col("close").alias(f"{prefix}_close"))


def signal_revisions(raw: DataFrame, history: DataFrame, at: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Bars whose bullish flag differs from what the mart showed at the moment ``at``.

    The earlier mart is computed from the versions that were current then.  Closes can be
    equal, since restated or late neighbours shift the averages too.
    """
    old, new = _last_of_day(versions_at(history, at), "old"), _last_of_day(raw, "new")
    return old.join(new, ["symbol", "price_date"]).where("old_signal != new_signal").select(
        "symbol", "price_date", "old_signal", "new_signal", "old_close", "new_close")
