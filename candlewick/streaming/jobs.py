"""Restartable Structured Streaming jobs.

All three jobs are exactly-once end to end: the source offsets and any streaming
state live in the query's checkpoint folder, and every micro-batch's output is
written by ``foreachBatch`` through idempotent steps (a landing write keyed by
batch id, then versioned publishes), so a micro-batch replayed after a crash
gives the same tables.

* ``run_session_stream``: event stamps stream in (any order, late ones
  included).  A streaming de-duplication on (sessionId, ts) feeds a streaming
  aggregate per session in update mode; each micro-batch merges the sessions it
  changed, joined to the static channel winners, into the summary table, and writes
  only the months in which those sessions started.  No watermark is set, because no event may be dropped for lateness.
* ``run_price_load_stream``: landed batch-file rows stream in.  Rows are logged to
  a landing table; files touched by the micro-batch are re-judged over all their
  landed rows; the keys of those files are rebuilt from the starting table and
  every accepted file's rows for them; only the years holding those keys are
  rewritten.  The result equals the ordered replay of
  all files whatever the arrival order or the micro-batch split, and a file
  that turns out to be rejected once all its rows are in is undone.
* ``run_vendor_stream``: vendor rows stream in; the counted runs owning the
  touched files are re-cleaned from their landed rows, and the keys those runs
  cover are rebuilt the same way.  Given the row counts of the files, a run waits
  until it is complete.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import loads as ld
from candlewick.operators import merge
from candlewick.operators import sessions as ses
from candlewick.operators import vendor as vd
from candlewick.plans import jobs
from candlewick.plans.session_updates import replace_sessions
from candlewick.schemas import (
    BAR_COLUMNS,
    KEY,
    PRICE_LOADS,
    SESSION_STAMPS,
    SESSION_SUMMARY,
    VENDOR_ROWS,
)
from candlewick.session import fresh_work_dir
from candlewick.sources.tables import TableStore, read_table

log = logging.getLogger("candlewick.streaming")

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, path_glob: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files matching ``path_glob``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)


def _landing_append(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to the landing log; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _landed(spark: SparkSession, root: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- sessions

def run_session_stream(spark: SparkSession, stamps: DataFrame, channels: DataFrame, store: TableStore,
                       checkpoint: str, table: str = "session_summary"):
    """Start the session-summary stream; returns the running query."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    store.ensure(table, SESSION_SUMMARY)
    winners = ses.channel_winner(channels)
    per_session = (stamps.where(F.col("sessionId").isNotNull())
                   .dropDuplicates(["sessionId", "ts"])
                   .groupBy("sessionId").agg(F.min("ts").alias("session_start"),
                                             F.max("ts").alias("session_end"),
                                             F.count(F.lit(1)).alias("event_count")))

    def merge_batch(changed: DataFrame, batch_id: int) -> None:
        changed = jobs.checkpointed(changed)  # read more than once below, while the state must advance once
        replace_sessions(store, table, changed.select("sessionId"), changed.join(winners, "sessionId"))

    return (per_session.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint}/sessions")
            .foreachBatch(merge_batch).trigger(availableNow=True).start())


def stream_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session summary kept current while the stamps table streams in."""
    work = fresh_work_dir(spark, "session-stream")
    store = TableStore(spark, f"{work}/analytics")
    stamps = table_stream(spark, f"{tables_dir.rstrip('/')}/session_stamps[.]parquet", SESSION_STAMPS)
    query = run_session_stream(spark, stamps, read_table(spark, tables_dir, "session_channels"), store, work)
    query.awaitTermination()
    return store.read("session_summary")


# ---------------------------------------------------------------- batch-file loads

def run_price_load_stream(spark: SparkSession, loads: DataFrame, base: DataFrame, store: TableStore,
                          checkpoint: str, expected_rows: DataFrame | None = None):
    """Start the batch-file upsert stream over ``loads`` rows; ``base`` is the
    starting raw table.  A file in ``expected_rows`` (batch_file, expected) changes
    nothing until that many of its rows have landed.  Returns the running query."""
    landing = f"{checkpoint}/landing"
    if not store.exists(jobs.RAW_TABLE):
        jobs.publish_raw(store, base)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        _landing_append(batch, landing, batch_id)
        landed = _landed(spark, landing, PRICE_LOADS).drop("batch_id")
        touched = batch.select("batch_file").distinct()
        typed_touched = ld.type_load_rows(landed.join(touched, "batch_file", "left_semi"))
        verdicts = ld.file_verdicts(ld.type_load_rows(landed))
        if expected_rows is not None:
            complete = F.col("expected").isNull() | (F.col("rows") >= F.col("expected"))
            verdicts = verdicts.join(expected_rows, "batch_file", "left").where(complete).drop("expected")
        for row in verdicts.join(touched, "batch_file", "left_semi").where(~F.col("accepted")).collect():
            log.warning("[LOAD] rejected %s: %s", row.batch_file, row.reason)
        affected = typed_touched.where(F.col("symbol").isNotNull() & F.col("price_date").isNotNull()) \
            .select(*KEY).distinct()
        accepted = (ld.type_load_rows(landed).join(verdicts.where("accepted").select("batch_file"), "batch_file")
                    .withColumn("_order", F.struct(*[F.col(c) for c in ld.LOAD_ORDER])))
        jobs.rebuild_stored_keys(store, base, accepted, affected)

    return (loads.writeStream.option("checkpointLocation", f"{checkpoint}/loads")
            .foreachBatch(apply_batch).trigger(availableNow=True).start())


def stream_price_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table after the landed batch-file rows have streamed in."""
    work = fresh_work_dir(spark, "load-stream")
    store = TableStore(spark, f"{work}/raw")
    loads = table_stream(spark, f"{tables_dir.rstrip('/')}/price_loads[.]parquet", PRICE_LOADS)
    query = run_price_load_stream(spark, loads, read_table(spark, tables_dir, "stored_prices"), store, work)
    query.awaitTermination()
    return store.read("raw_prices")


# ---------------------------------------------------------------- vendor rows

def run_vendor_stream(spark: SparkSession, rows: DataFrame, runs: DataFrame, files: DataFrame, base: DataFrame,
                      store: TableStore, checkpoint: str, expected_rows: DataFrame | None = None):
    """Start the vendor-row ingest stream; ``runs`` and ``files`` are static,
    ``base`` is the starting raw table.  With ``expected_rows`` (file_id, expected), a run
    changes nothing until that many rows of each of its files have landed.  Returns the
    running query."""
    landing = f"{checkpoint}/landing"
    if not store.exists(jobs.RAW_TABLE):
        jobs.publish_raw(store, base)
    counted = vd.counted_runs(runs)
    order = counted.select("run_id", F.struct("started_at", "run_id").alias("_order"))
    counted_files = vd.files_of_counted_runs(runs, files)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        _landing_append(batch, landing, batch_id)
        landed = _landed(spark, landing, VENDOR_ROWS).drop("batch_id")
        touched_runs = (counted_files.join(batch.select("file_id").distinct(), "file_id", "left_semi")
                        .select("run_id").distinct())
        if expected_rows is not None:
            arrived = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("arrived"))
            waiting = (counted_files.join(touched_runs, "run_id", "left_semi").join(expected_rows, "file_id")
                       .join(arrived, "file_id", "left").where("coalesce(arrived, 0) < expected").select("run_id"))
            touched_runs = jobs.checkpointed(touched_runs.join(waiting, "run_id", "left_anti"))
        run_files = counted_files.join(touched_runs, "run_id", "left_semi")
        layouts = vd.file_layouts(run_files)
        verdicts = vd.file_verdicts(layouts, landed)
        cleaned = vd.clean_vendor_rows(layouts, landed, verdicts)
        old = store.read_or("run_batches", cleaned.schema)
        batches = old.join(touched_runs, "run_id", "left_anti").unionByName(cleaned)
        store.publish(batches, "run_batches")
        batches = store.read("run_batches")
        skipped = vd.skipped_symbols(counted.join(touched_runs, "run_id", "left_semi"), verdicts)
        for row in skipped.collect():
            log.warning("[INGEST] run %s lacks %s so far (%s)", row.run_id, row.symbol, row.reason)
        repeated = merge.repeated_key_batches(batches, "run_id")
        accepted = batches.join(repeated.select("run_id"), "run_id", "left_anti").join(order, "run_id")
        # Every key that the runs' landed rows name, whether or not their file counts now: a
        # replay after a crash must also undo files that were spoiled since they were applied.
        landed_bars = vd.clean_vendor_rows(layouts, landed, verdicts.withColumn("status", F.lit("ok")))
        affected = landed_bars.where("price_date is not null").select(*KEY).distinct()
        jobs.rebuild_stored_keys(store, base, accepted.select(*BAR_COLUMNS, "_order"), affected)

    return (rows.writeStream.option("checkpointLocation", f"{checkpoint}/vendor")
            .foreachBatch(apply_batch).trigger(availableNow=True).start())


def stream_vendor_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table after the vendor rows have streamed in."""
    work = fresh_work_dir(spark, "vendor-stream")
    store = TableStore(spark, f"{work}/raw")
    rows = table_stream(spark, f"{tables_dir.rstrip('/')}/vendor_rows[.]parquet", VENDOR_ROWS)
    expected = read_table(spark, tables_dir, "vendor_rows").groupBy("file_id").agg(F.count(F.lit(1)).alias("expected"))
    query = run_vendor_stream(spark, rows, read_table(spark, tables_dir, "ingest_runs"),
                              read_table(spark, tables_dir, "vendor_files"),
                              read_table(spark, tables_dir, "stored_prices"), store, work, expected)
    query.awaitTermination()
    return store.read("raw_prices")

