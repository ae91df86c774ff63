"""Entry points over a folder of input tables: the price analytics queries.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
Parquet tables named in the module ``candlewick.sources.tables``.  Functions that
publish tables write below a fresh folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import indicators as ind
from candlewick.operators import quality as q
from candlewick.operators import serving as sv
from candlewick.operators import signals as sig
from candlewick.plans import jobs
from candlewick.session import fresh_work_dir
from candlewick.sources.tables import TableStore, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_prices")


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_work_dir(spark, label))


def staged_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the raw bar table, published as a replaceable view."""
    view = ind.staged_prices(_raw(spark, tables_dir))
    view.createOrReplaceTempView(jobs.STAGING_VIEW)
    return spark.table(jobs.STAGING_VIEW)


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means and momentum per staged symbol and row; replaces the table."""
    store = _store(spark, "features")
    store.publish(ind.price_features(_raw(spark, tables_dir)), jobs.FEATURES_TABLE)
    return store.read(jobs.FEATURES_TABLE)


def price_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart, replaced in full and served sorted by date, then symbol."""
    store = _store(spark, "mart")
    store.publish(ind.price_mart_unsorted(_raw(spark, tables_dir)), jobs.MART_TABLE)
    return store.read(jobs.MART_TABLE).orderBy("price_date", "symbol")


def model_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six not-NULL tests on symbol and price_date of staging, features and mart."""
    raw = _raw(spark, tables_dir)
    features = ind.price_features(raw)
    return q.null_checks({
        "staged_prices": ind.staged_prices(raw),
        "price_features": features,
        "price_mart": ind.with_trend_flag(features),
    })


def refresh_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transform run over the raw table and its history; returns the tests."""
    return jobs.refresh_analytics(spark, _raw(spark, tables_dir), read_table(spark, tables_dir, "price_versions"),
                                  _store(spark, "refresh"))


def raw_vs_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.raw_vs_features(_raw(spark, tables_dir))


def symbol_trend(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    return sv.symbol_trend(_raw(spark, tables_dir), symbol)


def dashboard_series(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                     lo: str | None = None, hi: str | None = None) -> DataFrame:
    return sv.dashboard_series(_raw(spark, tables_dir), symbols, lo, hi)


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.mart_preview(_raw(spark, tables_dir))


def bull_cross_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.bull_cross_events(_raw(spark, tables_dir))


def latest_signal_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.latest_signal_per_symbol(_raw(spark, tables_dir))


def daily_market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.daily_market_breadth(_raw(spark, tables_dir))


def momentum_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sv.momentum_leaders(_raw(spark, tables_dir), k)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.symbol_coverage(_raw(spark, tables_dir))


def price_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.price_date_gaps(_raw(spark, tables_dir))


def price_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.price_key_duplicates(_raw(spark, tables_dir))


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.staged_duplicate_keys(_raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.null_profile(_raw(spark, tables_dir))


def recent_price_count(spark: SparkSession, tables_dir: str, as_of: str | None = None, days: int = 365) -> DataFrame:
    """Raw bars of the last ``days`` days before ``as_of``, by default the day after the
    latest bar; the figure is logged and never fails the run."""
    counts = q.recent_count(_raw(spark, tables_dir), as_of, days)
    rows = q.log_counts(counts, "recent rows")
    return spark.createDataFrame(rows, counts.schema)


def ohlc_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars that break open/high/low/close invariants."""
    return q.ohlc_consistency_check(_raw(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw symbols whose latest bar lags the table's latest bar by more than a week."""
    return sv.stale_symbols(_raw(spark, tables_dir))


def price_candles(spark: SparkSession, tables_dir: str, period: str = "week") -> DataFrame:
    """Weekly or monthly candles per symbol."""
    return sv.price_candles(_raw(spark, tables_dir), period)


def symbol_return_stats(spark: SparkSession, tables_dir: str, last_rows: int | None = None) -> DataFrame:
    """Mean and standard deviation of the close returns per symbol."""
    return sig.symbol_return_stats(_raw(spark, tables_dir), last_rows)


def signal_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closes moved over the five rows after a bullish flag, and without one."""
    return sig.signal_forward_returns(_raw(spark, tables_dir))


def signal_revisions(spark: SparkSession, tables_dir: str, at: str = "2026-12-27 12:00:00") -> DataFrame:
    """Bars whose bullish flag differs from what the mart showed at an earlier moment."""
    return sig.signal_revisions(_raw(spark, tables_dir), read_table(spark, tables_dir, "price_versions"), at)
