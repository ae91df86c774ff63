"""Entry points over a folder of input tables: landed batch-file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import loads as ld
from candlewick.operators.indicators import price_mart_unsorted
from candlewick.plans import jobs
from candlewick.session import fresh_work_dir
from candlewick.sources.tables import TableStore, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "stored_prices"), read_table(spark, tables_dir, "price_loads")


def parse_price_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.parse_price_loads(read_table(spark, tables_dir, "price_loads"))


def load_price_batch(spark: SparkSession, tables_dir: str, batch_date: str | None = None) -> DataFrame:
    """Load one logical date's accepted files into the raw table, by default the latest's."""
    raw, loads = _inputs(spark, tables_dir)
    day = F.lit(batch_date).cast("date") if batch_date else loads.select(F.max("batch_date")).scalar()
    store = TableStore(spark, fresh_work_dir(spark, "load"))
    return jobs.load_batch_files(spark, loads.where(F.col("batch_date") == day), store, raw=raw)


def replay_price_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every accepted landed file, oldest first, to the raw table."""
    raw, loads = _inputs(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "replay"))
    return jobs.load_batch_files(spark, loads, store, raw=raw)


def live_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share the staging view, load the landed files, and return what another session sees."""
    raw, loads = _inputs(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "shared"))
    jobs.publish_raw(store, raw)
    view = jobs.share_staging_view(store)
    jobs.load_batch_files(spark, loads, store)
    return spark.newSession().table(view)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, loads = _inputs(spark, tables_dir)
    return ld.load_audit(raw, loads)


def load_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch file, how far its load stamps trail its logical date."""
    return ld.load_lag_report(read_table(spark, tables_dir, "price_loads"))


def mart_changes_after_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files, refresh the mart, and return the mart rows that changed."""
    raw, loads = _inputs(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "mart-changes"))
    jobs.publish_raw(store, raw)
    jobs.publish_mart(price_mart_unsorted(raw), raw, store)
    return jobs.load_and_refresh_mart(spark, loads, store)


def undo_price_load(spark: SparkSession, tables_dir: str, batch_file: str | None = None) -> DataFrame:
    """Load the landed files, then take one out again, by default the first that was accepted."""
    raw, loads = _inputs(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "undo"))
    loaded = jobs.load_batch_files(spark, loads, store, raw=raw)
    if batch_file is None:
        first = store.read(jobs.LEDGER_TABLE).orderBy(*ld.LOAD_ORDER).first()
        if first is None:
            return loaded
        batch_file = first.batch_file
    return jobs.undo_batch_file(loads, store, raw, batch_file)


def publish_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a night over the whole warehouse and return what another session finds by name."""
    raw, loads = _inputs(spark, tables_dir)
    store = TableStore(spark, fresh_work_dir(spark, "warehouse"))
    jobs.warehouse_night(spark, loads, read_table(spark, tables_dir, "session_channels"),
                         read_table(spark, tables_dir, "session_stamps"), store, raw=raw,
                         history=read_table(spark, tables_dir, "price_versions"))
    return jobs.table_inventory(spark.newSession(), store.database)
