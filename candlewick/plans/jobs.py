"""End-to-end jobs with side effects: publish tables, log figures, gate on checks.

Each job takes DataFrames (or reads its current state from a ``TableStore``) and
publishes its outputs through the store, so a failed run leaves the previous
tables readable and a restart simply runs again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import history as hist
from candlewick.operators import indicators as ind
from candlewick.operators import loads as ld
from candlewick.operators import merge
from candlewick.operators import quality as q
from candlewick.operators import sessions as ses
from candlewick.operators import vendor as vd
from candlewick.schemas import BAR_COLUMNS, CHECK_VERDICT, HISTORY_COLUMNS, KEY, MART_COLUMNS, MEASURES, PRICE_HISTORY, RAW_PRICES
from candlewick.session import ensure_checkpoint_dir
from candlewick.sources.batch_csv import write_run_batches
from candlewick.sources.csv_files import read_csv_folder
from candlewick.sources.tables import WHOLE, TableStore, stage_batch

log = logging.getLogger("candlewick.jobs")


RAW_TABLE = "raw_prices"
HISTORY_TABLE = "price_history"
FEATURES_TABLE = "price_features"
MART_TABLE = "price_mart"
CARRY_TABLE = "price_mart_carry"
STAGING_VIEW = "staged_prices"
SUMMARY_TABLE = "session_summary"
CONFLICTS_TABLE = "session_channel_conflicts"
LOAD_REPORT_TABLE = "load_report"
VENDOR_REPORT_TABLE = "vendor_file_report"
LEDGER_TABLE = "applied_batch_files"
UNDONE_TABLE = "undone_batch_files"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result once in the shared checkpoint folder
    (``spark.checkpoint.dir``), cutting its lineage so later steps and retries
    after a lost executor read it instead of recomputing it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- raw table by period

def year_of(date: Column) -> Column:
    """Calendar year of a bar as text (``none`` for a missing date), the part it is stored in.
    A daily load with a one-year lookback touches at most two years; finer parts only
    add folders and listing work."""
    return F.coalesce(F.substring(date.cast("string"), 1, 4), F.lit("none"))


def _years(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select(year_of(F.col("price_date"))).distinct().collect()]


def publish_raw(store: TableStore, raw: DataFrame) -> DataFrame:
    """Publish a whole raw table, one part per year of price_date."""
    store.publish_parts(raw.select(*BAR_COLUMNS), RAW_TABLE, year_of(F.col("price_date")))
    return store.read(RAW_TABLE)


def _raw_of_years(store: TableStore, years: list[str]) -> DataFrame:
    """Stored raw rows of some years.  A table not yet kept by year is written anew first."""
    settle_raw(store)
    if WHOLE in store.parts(RAW_TABLE):
        publish_raw(store, store.read(RAW_TABLE))
    return store.read(RAW_TABLE, years)


def upsert_stored_raw(store: TableStore, batches: DataFrame, changes: str | None = None, step: int = 0) -> DataFrame:
    """Apply ordered batches (``_order``) to the stored raw table.  Only the years
    that hold a batch key are read, upserted and written again, so a daily load costs
    its lookback window, not the whole table.

    With a table of ``changes`` (see ``TableStore.keep_changes``), ``batches`` is the one
    batch of a ``step``, and only its rows are written and returned."""
    if changes is not None:
        store.add_change(batches.select(*BAR_COLUMNS), changes, step)
        return batches
    latest = checkpointed(merge.latest_per_key(batches))
    years = _years(latest)
    if years:
        updated = merge.upsert(_raw_of_years(store, years), latest).select(*BAR_COLUMNS)
        store.publish_parts(updated, RAW_TABLE, year_of(F.col("price_date")), replace=years)
    return store.read(RAW_TABLE)


# The raw table as shown while a backfill keeps the rows of its files beside it.
_RAW_WITH_CHANGES = """
, latest AS (SELECT symbol, price_date, max_by(struct({values}), _part) AS new FROM changes GROUP BY symbol, price_date)
SELECT symbol, price_date, {updated} FROM stored LEFT JOIN latest USING (symbol, price_date)
UNION ALL SELECT symbol, price_date, new.* FROM latest LEFT ANTI JOIN stored USING (symbol, price_date)
""".format(values=", ".join(merge.VALUE_COLUMNS),
           updated=", ".join(f"if(new IS NULL, stored.{c}, new.{c}) AS {c}" for c in merge.VALUE_COLUMNS))


def settle_raw(store: TableStore) -> None:
    """Write raw rows that a backfill has kept beside the table into the years they belong to."""
    changes = store.changes(RAW_TABLE)
    if changes is not None:
        year, years = year_of(F.col("price_date")), _years(changes)
        store.publish_parts(store.read(RAW_TABLE).where(year.isin(years)), RAW_TABLE, year, replace=years)


def rebuild_stored_keys(store: TableStore, base: DataFrame, contributions: DataFrame,
                        affected: DataFrame) -> DataFrame:
    """Replace the stored raw rows of the ``affected`` keys by ``base``'s rows for
    them upserted with the latest ``contributions`` (ordered by ``_order``).  Only
    the years holding affected keys are read and rewritten."""
    years = _years(affected)
    if years:
        rebuilt = merge.apply_batches(base.join(affected, KEY, "left_semi"),
                                      contributions.join(affected, KEY, "left_semi"))
        others = _raw_of_years(store, years).join(affected, KEY, "left_anti").select(*BAR_COLUMNS)
        store.publish_parts(others.unionByName(rebuilt), RAW_TABLE, year_of(F.col("price_date")), replace=years)
    return store.read(RAW_TABLE)


# ---------------------------------------------------------------- analytics refresh

def refresh_analytics(spark: SparkSession, raw: DataFrame, history: DataFrame | None,
                      store: TableStore) -> DataFrame:
    """Daily transform run: publish the staging view, replace features and mart,
    run the six not-NULL tests on what was published, and replace the history
    with a snapshot of ``raw`` only if every test passed.  A failed test leaves
    the history as it was (the mart stays replaced).  Returns the test rows."""
    ind.staged_prices(raw).createOrReplaceTempView(STAGING_VIEW)
    store.publish(ind.price_features(raw), FEATURES_TABLE)
    features = store.read(FEATURES_TABLE)
    publish_mart(ind.with_trend_flag(features), raw, store)
    checks = q.null_checks({
        "staged_prices": spark.table(STAGING_VIEW),
        "price_features": features,
        "price_mart": store.read(MART_TABLE),
    })
    rows = checks.collect()
    for row in rows:
        log.info("[TEST] not_null %s.%s failures=%s", row.model, row.column_name, row.failures)
    if all(row.failures == 0 for row in rows):
        publish_snapshot(raw, store, history=history)
    else:
        log.warning("[TEST] not-NULL tests failed; history snapshot skipped")
    return spark.createDataFrame(rows, CHECK_VERDICT)


def share_staging_view(store: TableStore) -> str:
    """Publish the staging view over the stored raw table for other sessions, and return its
    name.  It holds no rows and shows every later load by itself."""
    name = store.qualified(STAGING_VIEW)
    columns = ", ".join(["upper(symbol) AS symbol", "price_date", *MEASURES])
    store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {store.qualified(RAW_TABLE)}")
    return name


def _history_part() -> Column:
    """Open versions are stored by the year of their bar, closed ones by the month of closing."""
    closed = F.concat(F.lit("closed-"), F.substring(F.col("valid_to").cast("string"), 1, 7))
    return F.coalesce(closed, F.concat(F.lit("open-"), year_of(F.col("price_date"))))


def publish_history(history: DataFrame, store: TableStore) -> DataFrame:
    """Replace the whole stored history."""
    store.publish_parts(history.select(*HISTORY_COLUMNS), HISTORY_TABLE, _history_part())
    return store.read(HISTORY_TABLE)


# The history as shown while a backfill keeps its new versions beside it: a version ends where the next one starts.
_HISTORY_WITH_CHANGES = """
, following AS (SELECT symbol, price_date, min(valid_from) AS next FROM changes GROUP BY symbol, price_date)
SELECT {columns} FROM stored WHERE valid_to IS NOT NULL
UNION ALL SELECT {closed} FROM stored LEFT JOIN following USING (symbol, price_date) WHERE valid_to IS NULL
UNION ALL SELECT {added} FROM changes
""".format(columns=", ".join(HISTORY_COLUMNS),
           closed=", ".join("next AS valid_to" if c == "valid_to" else c for c in HISTORY_COLUMNS),
           added=", ".join("lead(valid_from) OVER (PARTITION BY symbol, price_date ORDER BY valid_from) AS valid_to"
                           if c == "valid_to" else c for c in HISTORY_COLUMNS))


def settle_history(store: TableStore) -> None:
    """Write versions that a backfill has kept beside the history into the parts they belong to or close versions in."""
    added = store.changes(HISTORY_TABLE)
    if added is not None:
        months = added.select(F.substring(F.col("valid_from").cast("string"), 1, 7)).distinct().collect()
        parts = [f"open-{year}" for year in _years(added)] + [f"closed-{month[0]}" for month in months]
        store.publish_parts(store.read(HISTORY_TABLE).where(_history_part().isin(parts)), HISTORY_TABLE, _history_part(),
                            replace=parts)


def publish_snapshot(raw: DataFrame, store: TableStore, history: DataFrame | None = None,
                     changes: str | None = None, step: int = 0) -> DataFrame:
    """Snapshot ``raw`` onto ``history`` -- by default the stored history, created
    empty if absent -- and publish the result.

    A stored history is read and written in parts: the open versions of the years that
    ``raw`` changes, and the versions closed in the month that it closes more in.  So a
    snapshot's cost follows the day's changes, not the length of the history.

    With a table of ``changes`` (see ``TableStore.keep_changes``), ``raw`` is one batch of
    ``hist.with_open_state``, and only the versions that it adds in this ``step`` are written
    and returned."""
    if changes is not None:
        added = hist.new_versions(hist.change_rows(raw.where(F.col("ingested_at").isNotNull())))
        store.add_change(added, changes, step)
        return added
    stored = history is None and store.exists(HISTORY_TABLE)
    if stored:
        settle_history(store)
        current = store.read(HISTORY_TABLE, [f"open-{year}" for year in _years(raw)])
    else:
        history = raw.sparkSession.createDataFrame([], PRICE_HISTORY) if history is None else history
        current = history.where("valid_to IS NULL")
    current = current.select(*HISTORY_COLUMNS)
    found = checkpointed(hist.snapshot_changes(current, raw))
    closings = (found.where(F.col("change_type") == "update")
                .select(*KEY, F.col("_t").alias("_close_at")).distinct())
    replace = None
    if stored:
        years = _years(found)
        if not years:
            return store.read(HISTORY_TABLE)
        months = [r[0] for r in closings.select(F.substring(F.col("_close_at").cast("string"), 1, 7)).distinct().collect()]
        replace = [f"open-{year}" for year in years] + [f"closed-{month}" for month in months]
        current = current.where(year_of(F.col("price_date")).isin(years))
        settled = store.read(HISTORY_TABLE, [part for part in replace if part.startswith("closed-")])
    else:
        settled = history.where("valid_to IS NOT NULL")
    before = settled.select(*HISTORY_COLUMNS).unionByName(current)
    result = hist.close_open_versions(before, closings).unionByName(hist.new_versions(found))
    store.publish_parts(result, HISTORY_TABLE, _history_part(), replace=replace)
    return store.read(HISTORY_TABLE)


def publish_mart(mart: DataFrame, raw: DataFrame, store: TableStore) -> None:
    """Publish a whole mart by year, and beside it the rows of ``raw`` that later refreshes go on from."""
    store.publish_parts(mart, MART_TABLE, year_of(F.col("price_date")))
    store.publish(ind.last_rows(raw.select(*BAR_COLUMNS)), CARRY_TABLE)


def incremental_mart_refresh(new_rows: DataFrame, store: TableStore, raw: DataFrame | None = None) -> DataFrame:
    """Bring the stored mart up to date with ``new_rows`` of the raw table.

    For a symbol whose new rows follow its old ones, the few rows carried over from the last
    refresh are all the context that its windows need.  A symbol with a restated bar, or one
    on the last stored day, is computed again from ``raw``, which must hold the new rows
    already (by default the stored raw table), and replaced from that bar on.  Only years with
    such rows are written.  The result equals a full rebuild row for row."""
    carried = store.read(CARRY_TABLE)
    symbol = F.upper("symbol").alias("_symbol")
    last = carried.groupBy(symbol).agg(F.max("price_date").alias("_last"))
    starts = checkpointed(new_rows.groupBy(symbol).agg(F.min("price_date").alias("_from")).join(last, "_symbol", "left")
                          .select("_symbol", "_from", F.coalesce(F.col("_from") <= F.col("_last"), F.lit(False)).alias("_restated")))

    def of(rows: DataFrame, symbols: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.select(*BAR_COLUMNS, symbol).join(symbols, "_symbol", how).select(*BAR_COLUMNS)

    followed = starts.where("not _restated")
    context = of(carried, followed).unionByName(of(new_rows, followed))
    if not starts.where("_restated").isEmpty():
        context = context.unionByName(of(store.read(RAW_TABLE) if raw is None else raw, starts.where("_restated")))
    context = checkpointed(context)
    fresh = checkpointed(ind.price_mart_unsorted(context).join(starts, F.col("symbol") == F.col("_symbol"))
                         .where("price_date >= _from").select(*MART_COLUMNS))
    years = _years(fresh)
    if years:
        kept = (store.read(MART_TABLE, years).join(starts, F.col("symbol") == F.col("_symbol"), "left")
                .where("_from IS NULL OR price_date < _from").select(*MART_COLUMNS))
        store.publish_parts(kept.unionByName(fresh), MART_TABLE, year_of(F.col("price_date")), replace=years)
        store.publish(of(carried, starts, "left_anti").unionByName(ind.last_rows(context)), CARRY_TABLE)
    return store.read(MART_TABLE).orderBy("price_date", "symbol")


def load_and_refresh_mart(spark: SparkSession, loads: DataFrame, store: TableStore) -> DataFrame:
    """Load landed files into the stored raw table, bring the stored mart up to date, and return
    the mart's changed rows for downstream copies (see ``merge.row_changes``).

    Only the years that the refresh wrote are compared.  All accepted files in ``loads`` count
    as new for the mart, so a run that broke off after the load makes up for it."""
    before = store.parts(MART_TABLE)
    load_batch_files(spark, loads, store)
    keys = checkpointed(ld.accepted_load_rows(loads).select(*KEY).distinct())
    new_rows = store.read(RAW_TABLE, _years(keys)).join(keys, KEY, "left_semi")
    incremental_mart_refresh(new_rows, store)
    after = store.parts(MART_TABLE)
    old, new = ({part: table for part, table in side.items() if other.get(part) != table}
                for side, other in ((before, after), (after, before)))
    return merge.row_changes(store.read_written(MART_TABLE, old), store.read_written(MART_TABLE, new))


# ---------------------------------------------------------------- sessions

def session_job(channels: DataFrame, stamps: DataFrame, store: TableStore) -> DataFrame:
    """Replace the session summary in the analytics schema, log its row count,
    report sessions whose channel rows conflict, then fail if any sessionId
    repeats in what was written.  Returns the written summary."""
    store.publish(ses.session_summary(channels, stamps), SUMMARY_TABLE)
    store.publish(ses.session_channel_conflicts(channels), CONFLICTS_TABLE)
    written = store.read(SUMMARY_TABLE)
    per_id = written.groupBy("sessionId").agg(F.count(F.lit(1)).alias("_n"))
    figures = per_id.agg(F.lit("summary").alias("figure"), F.sum("_n").alias("rows"),
                         F.count_if(F.col("_n") > 1).alias("repeated_ids")).unionByName(
        store.read(CONFLICTS_TABLE).agg(F.lit("conflicts").alias("figure"), F.count(F.lit(1)).alias("rows"),
                                        F.lit(0).cast("long").alias("repeated_ids")))
    found = {row.figure: row for row in figures.collect()}
    log.info("[SESSIONS] session_summary rows: %s", found["summary"].rows or 0)
    log.info("[SESSIONS] sessions with conflicting channel rows: %s", found["conflicts"].rows)
    repeated = found["summary"].repeated_ids
    if repeated:
        raise q.CheckFailed(f"{repeated} session ids occur more than once in the summary")
    return written


# ---------------------------------------------------------------- batch-file loads

def load_batch_files(spark: SparkSession, loads: DataFrame, store: TableStore,
                     raw: DataFrame | None = None) -> DataFrame:
    """Apply the accepted landed files in ``loads`` (oldest first) to the raw table,
    skipping files that the ledger lists with the same content, and publish the new raw
    table and the ledger.  Every file's verdict is published as a report and rejected files are
    logged.  Re-running after a failure re-applies the unlisted files in order,
    which gives the same table."""
    ledger = store.read_or(LEDGER_TABLE, _ledger_schema())
    typed = ld.type_load_rows(loads)
    store.publish(ld.file_verdicts(typed), LOAD_REPORT_TABLE)
    verdicts = store.read(LOAD_REPORT_TABLE)
    for row in verdicts.where(~F.col("accepted")).select("batch_file", "reason").collect():
        log.warning("[LOAD] rejected %s: %s", row.batch_file, row.reason)
    accepted = verdicts.where("accepted").select("batch_file").join(_contents(typed), "batch_file")
    pending = checkpointed(accepted.join(ledger, ["batch_file", "content"], "left_anti"))
    batch_rows = (typed.join(pending.select("batch_file"), "batch_file")
                  .withColumn("_order", F.struct(*[F.col(c) for c in ld.LOAD_ORDER])))
    staged = stage_batch(batch_rows, RAW_PRICES, f"{RAW_TABLE}_stage")
    _apply_to_raw(store, staged, raw)
    store.publish(ledger.join(pending, "batch_file", "left_anti").unionByName(pending), LEDGER_TABLE)
    return store.read(RAW_TABLE)


def _apply_to_raw(store: TableStore, batches: DataFrame, raw: DataFrame | None) -> None:
    """Upsert ordered batches into the stored raw table, rewriting only the touched years.
    ``raw`` is where an empty store starts from; a rerun goes on from what is stored."""
    if raw is not None and not store.exists(RAW_TABLE):
        publish_raw(store, merge.apply_batches(raw, batches))
        return
    if not store.exists(RAW_TABLE):
        publish_raw(store, batches.sparkSession.createDataFrame([], RAW_PRICES))
    upsert_stored_raw(store, batches)


def undo_batch_file(loads: DataFrame, store: TableStore, base: DataFrame, batch_file: str) -> DataFrame:
    """Take one loaded batch file out of the raw table again, and return the table.

    Bars that the file wrote get the values that ``base``, the table before any load, and the
    other loaded files give them.  ``loads`` holds the rows of all loaded files.  Only years with
    bars of the file are written.  The file stays in the ledger, so a restarted load skips it,
    and is noted as undone, so that undoing another file does not bring it back.  A file that is
    not loaded changes nothing."""
    undone = store.read_or(UNDONE_TABLE, _ledger_schema())
    counting = checkpointed(store.read(LEDGER_TABLE).join(undone, ["batch_file", "content"], "left_anti"))
    this = F.col("batch_file") == batch_file
    if not counting.where(this).isEmpty():
        rows = ld.accepted_load_rows(loads).join(counting.select("batch_file"), "batch_file", "left_semi")
        rebuild_stored_keys(store, base, rows.where(~this), checkpointed(rows.where(this).select(*KEY).distinct()))
        store.publish(undone.unionByName(counting.where(this)), UNDONE_TABLE)
    return store.read(RAW_TABLE)


def load_csv_folder(spark: SparkSession, folder: str, store: TableStore, raw: DataFrame | None = None) -> DataFrame:
    """Load whatever batch CSV files have landed below ``folder`` into the raw table.
    Files loaded before are skipped unless their content was replaced."""
    store.publish(read_csv_folder(spark, folder), "landed_csv_rows")
    return load_batch_files(spark, store.read("landed_csv_rows"), store, raw=raw)


def _contents(typed: DataFrame) -> DataFrame:
    """Batch files with a digest of their rows, by which a replaced file is recognised."""
    digest = F.sum(F.xxhash64(*BAR_COLUMNS).cast("decimal(20,0)")).cast("string")
    return typed.groupBy("batch_file", "batch_date").agg(digest.alias("content"))


def _ledger_schema() -> T.StructType:
    return T.StructType([T.StructField("batch_file", T.StringType()), T.StructField("batch_date", T.DateType()),
                         T.StructField("content", T.StringType())])


# The ledger as shown during a backfill; a replaced file takes the place of its earlier content.
_LEDGER_WITH_CHANGES = """
SELECT batch_file, batch_date, content FROM stored LEFT ANTI JOIN changes USING (batch_file)
UNION ALL SELECT batch_file, batch_date, content FROM changes
"""


def history_from_loads(spark: SparkSession, raw: DataFrame, history: DataFrame, loads: DataFrame,
                       store: TableStore) -> DataFrame:
    """Backfill the history a daily schedule would have built: snapshot ``raw``,
    then for each accepted file in order upsert it and snapshot again.

    The raw table, the history and the ledger are written after every file, and a
    restart goes on after the last file in the ledger.  A file costs its own rows: they
    and their new versions are kept beside the two tables, which show them at once, and
    are written into the years they belong to after the last file.  After an upsert all
    raw rows of a key carry the file's values, so the file's own rows are all that the
    snapshot has to see.  ``hist.snapshot_sequence`` gives the same history in one pass,
    without the tables in between.  Returns the history."""
    store.publish(ld.accepted_load_rows(loads), "accepted_load_rows")
    accepted = store.read("accepted_load_rows")
    ledger = store.read_or(LEDGER_TABLE, _ledger_schema())
    pending = _contents(accepted).join(ledger, ["batch_file", "content"], "left_anti")
    if not store.exists(RAW_TABLE):
        publish_raw(store, raw)
    settle_raw(store)
    # Also catches up with a file that was applied right before a run broke off.
    publish_snapshot(store.read(RAW_TABLE), store, history=None if store.exists(HISTORY_TABLE) else history)
    files = pending.orderBy(*ld.LOAD_ORDER).select(*ledger.columns).collect()  # one row per file
    if not files:
        return store.read(HISTORY_TABLE)
    steps = spark.createDataFrame([(step, *file) for step, file in enumerate(files)],
                                  T.StructType([T.StructField("_step", T.IntegerType()), *_ledger_schema()]))
    rows = hist.with_open_state(store.read(HISTORY_TABLE), accepted.join(steps, ld.LOAD_ORDER), "_step")
    store.publish(rows.hint("rebalance", "_step"), "pending_load_rows", "_step")
    rows = store.read("pending_load_rows")
    raw_changes = store.keep_changes(RAW_TABLE, RAW_PRICES, _RAW_WITH_CHANGES)
    new_versions = store.keep_changes(HISTORY_TABLE, PRICE_HISTORY, _HISTORY_WITH_CHANGES)
    store.publish(ledger, LEDGER_TABLE)
    applied = store.keep_changes(LEDGER_TABLE, _ledger_schema(), _LEDGER_WITH_CHANGES)
    for step, file in enumerate(files):
        of_file = rows.where(F.col("_step") == step)
        upsert_stored_raw(store, of_file, changes=raw_changes, step=step)
        publish_snapshot(of_file, store, changes=new_versions, step=step)
        store.add_change(spark.range(0, 1, 1, 1).select(*[F.lit(file[c]).alias(c) for c in ledger.columns]), applied, step)
        log.info("[BACKFILL] applied %s", file.batch_file)
    settle_raw(store)
    settle_history(store)
    store.publish(ledger.join(steps, "batch_file", "left_anti").unionByName(steps.drop("_step")), LEDGER_TABLE)
    return store.read(HISTORY_TABLE)


# ---------------------------------------------------------------- vendor ingest

def ingest_prices(spark: SparkSession, runs: DataFrame, files: DataFrame, rows: DataFrame,
                  store: TableStore, csv_root: str, raw: DataFrame | None = None,
                  recent_days: int = 365) -> DataFrame:
    """Daily ingest of every counted run: clean the vendor files, report skipped
    symbols, write each run's batch as a header CSV, reject batches that repeat a
    key, upsert the accepted batches in run order, publish and log the recent-row
    count.  Re-running replaces the CSVs and re-applies the same batches, which
    gives the same table."""
    counted = vd.counted_runs(runs)
    layouts = vd.file_layouts(vd.files_of_counted_runs(runs, files))
    store.publish(vd.file_verdicts(layouts, rows), VENDOR_REPORT_TABLE)
    verdicts = store.read(VENDOR_REPORT_TABLE)
    order = counted.select("run_id", F.struct("started_at", "run_id").alias("_order"))
    cleaned = vd.clean_vendor_rows(layouts, rows, verdicts).join(order, "run_id")
    store.publish(cleaned, "run_batches")
    landed = store.read("run_batches")
    for row in vd.skipped_symbols(counted, verdicts).collect():
        log.warning("[INGEST] run %s skipped %s (%s)", row.run_id, row.symbol, row.reason)
    write_run_batches(counted, landed, csv_root)
    repeated = merge.repeated_key_batches(landed, "run_id")
    for row in repeated.collect():
        log.warning("[INGEST] run %s rejected: %s repeated keys", row.run_id, row.repeated_keys)
    accepted = landed.join(repeated.select("run_id"), "run_id", "left_anti")
    staged = stage_batch(accepted, RAW_PRICES, f"{RAW_TABLE}_stage")
    _apply_to_raw(store, staged, raw)
    result = store.read(RAW_TABLE)
    q.log_counts(q.recent_count(result, days=recent_days), "recent rows")
    return result


def nightly_price_run(spark: SparkSession, runs: DataFrame, files: DataFrame, rows: DataFrame, store: TableStore,
                      csv_root: str, raw: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """The whole night: ingest the vendor downloads, then rebuild and test the models on the
    new raw table and snapshot it if every test passes.  Returns the new mart.

    ``raw`` and ``history`` are where an empty store starts from; later nights go on from
    what is stored."""
    updated = ingest_prices(spark, runs, files, rows, store, csv_root, raw=raw)
    refresh_analytics(spark, updated, None if store.exists(HISTORY_TABLE) else history, store)
    return store.read(MART_TABLE).orderBy("price_date", "symbol")


def warehouse_night(spark: SparkSession, loads: DataFrame, channels: DataFrame, stamps: DataFrame, store: TableStore,
                    raw: DataFrame | None = None, history: DataFrame | None = None) -> None:
    """One night over both workloads: load the landed files, share the staging view, rebuild and
    test the models, snapshot the raw table if every test passes, and rebuild the session summary.

    Other sessions read each table by name, in its new state as soon as it is written.  ``raw``
    and ``history`` are where an empty store starts from."""
    updated = load_batch_files(spark, loads, store, raw=raw)
    share_staging_view(store)
    refresh_analytics(spark, updated, None if store.exists(HISTORY_TABLE) else history, store)
    session_job(channels, stamps, store)


def table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Rows and latest date of every published table, read by name only."""
    latest = {table: F.max("price_date") for table in (RAW_TABLE, STAGING_VIEW, FEATURES_TABLE, MART_TABLE, HISTORY_TABLE)}
    latest[SUMMARY_TABLE] = F.max("session_end").cast("date")
    figures = [spark.table(f"`{database}`.`{table}`").agg(F.count(F.lit(1)).alias("rows"), date.alias("latest_date"))
               .select(F.lit(table).alias("table_name"), "rows", "latest_date") for table, date in latest.items()]
    return reduce(DataFrame.unionByName, figures)
