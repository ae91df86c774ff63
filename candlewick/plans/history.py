"""Entry points over a folder of input tables: the price history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import history as hist
from candlewick.plans import jobs
from candlewick.session import fresh_work_dir
from candlewick.sources.tables import TableStore, read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "stored_prices"), read_table(spark, tables_dir, "price_versions")


def price_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the raw bar table onto the stored history and publish the result."""
    raw, versions = _tables(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "history"))
    return jobs.publish_snapshot(raw, store, history=versions)


def initial_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First snapshot: create the history table and open one version per key."""
    raw = read_table(spark, tables_dir, "stored_prices")
    store = TableStore(spark, fresh_work_dir(spark, "history"))
    return jobs.publish_snapshot(raw, store)


def history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, versions = _tables(spark, tables_dir)
    return hist.history_changes(versions, raw)


def history_as_of(spark: SparkSession, tables_dir: str, at: str = "2026-12-27 12:00:00") -> DataFrame:
    return hist.history_as_of(read_table(spark, tables_dir, "price_versions"), at)


def history_key_timeline(spark: SparkSession, tables_dir: str, symbol: str | None = None,
                         price_date: str | None = None) -> DataFrame:
    return hist.history_key_timeline(read_table(spark, tables_dir, "price_versions"), symbol, price_date)


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.history_integrity_check(read_table(spark, tables_dir, "price_versions"))


def price_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.price_restatements(read_table(spark, tables_dir, "price_versions"))


def history_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.history_version_churn(read_table(spark, tables_dir, "price_versions"))


def history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, versions = _tables(spark, tables_dir)
    return hist.history_reconcile(raw, versions)


def history_from_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the history over every landed batch file, oldest first."""
    raw, versions = _tables(spark, tables_dir)
    loads = read_table(spark, tables_dir, "price_loads")
    store = TableStore(spark, fresh_work_dir(spark, "backfill"))
    return jobs.history_from_loads(spark, raw, versions, loads, store)


def merge_restamped_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored history by one without versions that changed no value."""
    store = TableStore(spark, fresh_work_dir(spark, "merged-history"))
    return jobs.publish_history(hist.merge_restamped_versions(read_table(spark, tables_dir, "price_versions")), store)
