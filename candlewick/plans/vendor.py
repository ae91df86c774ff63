"""Entry points over a folder of input tables: vendor landing and daily ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import vendor as vd
from candlewick.plans import jobs
from candlewick.session import fresh_work_dir
from candlewick.sources.batch_csv import read_batch_csv, type_batch, write_run_batches
from candlewick.sources.tables import TableStore, read_table


def _vendor(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "ingest_runs"), read_table(spark, tables_dir, "vendor_files"),
            read_table(spark, tables_dir, "vendor_rows"))


def requested_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.requested_symbols(read_table(spark, tables_dir, "ingest_runs"))


def normalize_vendor_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.normalize_vendor_headers(read_table(spark, tables_dir, "vendor_files"))


def flatten_vendor_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, files, rows = _vendor(spark, tables_dir)
    return vd.flatten_vendor_columns(files, rows)


def extract_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.extract_vendor_bars(*_vendor(spark, tables_dir))


def scan_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.scan_price_history(*_vendor(spark, tables_dir))


def skipped_symbol_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.skipped_symbol_report(*_vendor(spark, tables_dir))


def vendor_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, files, rows = _vendor(spark, tables_dir)
    return vd.vendor_landing_audit(files, rows)


def run_attempt_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.run_attempt_audit(*_vendor(spark, tables_dir))


def vendor_price_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.vendor_price_diffs(*_vendor(spark, tables_dir), read_table(spark, tables_dir, "stored_prices"))


def write_batch_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each counted run's cleaned batch as a header CSV and read them back."""
    runs, files, rows = _vendor(spark, tables_dir)
    csv_root = fresh_work_dir(spark, "csv")
    names = write_run_batches(vd.counted_runs(runs), vd.extract_vendor_bars(runs, files, rows), csv_root)
    return type_batch(read_batch_csv(spark, csv_root, names))


def ingest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ingest of every counted run into the raw bar table."""
    runs, files, rows = _vendor(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "ingest"))
    return jobs.ingest_prices(spark, runs, files, rows, store, fresh_work_dir(spark, "csv"),
                              raw=read_table(spark, tables_dir, "stored_prices"))


def nightly_price_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the vendor downloads, rebuild and test the models, snapshot; returns the mart."""
    runs, files, rows = _vendor(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "night"))
    return jobs.nightly_price_run(spark, runs, files, rows, store, fresh_work_dir(spark, "csv"),
                                  raw=read_table(spark, tables_dir, "stored_prices"),
                                  history=read_table(spark, tables_dir, "price_versions"))
