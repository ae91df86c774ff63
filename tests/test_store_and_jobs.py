"""The versioned table store and the end-to-end jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import history as hist
from candlewick.operators import indicators as ind
from candlewick.operators import loads as ld
from candlewick.operators import quality as q
from candlewick.plans import jobs
from candlewick.schemas import PRICE_HISTORY, PRICE_LOADS, RAW_PRICES, SESSION_CHANNELS, SESSION_STAMPS
from candlewick.sources.tables import TableStore, read_table
from helpers import D


def test_failed_write_leaves_the_previous_version_readable(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(3), "t")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.publish(broken, "t")
    assert sorted(r.id for r in TableStore(spark, scratch).read("t").collect()) == [0, 1, 2]
    store.publish(spark.range(4), "t")
    assert TableStore(spark, scratch).read("t").count() == 4


def test_refresh_snapshots_only_when_tests_pass(spark, scratch):
    good = spark.createDataFrame([("A", dt.date(2025, 1, 1), None, None, None, D("1"), None, None,
                                   dt.datetime(2025, 1, 2))], RAW_PRICES)
    store = TableStore(spark, scratch)
    checks = jobs.refresh_analytics(spark, good, spark.createDataFrame([], PRICE_HISTORY), store)
    assert all(r.failures == 0 for r in checks.collect())
    assert store.read(jobs.HISTORY_TABLE).count() == 1
    bad = good.unionByName(good.withColumn("symbol", F.lit(None).cast("string")))
    checks = jobs.refresh_analytics(spark, bad, store.read(jobs.HISTORY_TABLE), store)
    failing = {(r.model, r.column_name) for r in checks.collect() if r.failures}
    assert failing == {("staged_prices", "symbol"), ("price_features", "symbol"), ("price_mart", "symbol")}
    assert store.read(jobs.MART_TABLE).count() == 2
    assert store.read(jobs.HISTORY_TABLE).count() == 1


def test_session_job_fails_after_writing_when_ids_repeat(spark, scratch, monkeypatch):
    channels = spark.createDataFrame([(1, "s1", "web")], SESSION_CHANNELS)
    stamps = spark.createDataFrame([("s1", dt.datetime(2026, 10, 1))], SESSION_STAMPS)
    store = TableStore(spark, scratch)
    assert jobs.session_job(channels, stamps, store).count() == 1
    from candlewick.operators import sessions as ses
    original = ses.session_summary
    monkeypatch.setattr(ses, "session_summary", lambda c, s: original(c, s).unionByName(original(c, s)))
    with pytest.raises(q.CheckFailed):
        jobs.session_job(channels, stamps, store)
    assert store.read(jobs.SUMMARY_TABLE).count() == 2


def test_load_replay_resumes_after_the_ledger(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw, loads = read_table(spark, tables, "stored_prices"), read_table(spark, tables, "price_loads")
    full = TableStore(spark, f"{scratch}/full")
    expected = sorted(tuple(r) for r in jobs.load_batch_files(spark, loads, full, raw=raw).collect())
    split = TableStore(spark, f"{scratch}/split")
    split.publish(raw, jobs.RAW_TABLE)
    first_day = loads.select(F.min("batch_date")).scalar()
    jobs.load_batch_files(spark, loads.where(F.col("batch_date") == first_day), split)
    resumed = jobs.load_batch_files(spark, loads, split)
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    again = jobs.load_batch_files(spark, loads, split)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_ingest_rerun_gives_the_same_table(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    runs, files, rows = (read_table(spark, tables, n) for n in ("ingest_runs", "vendor_files", "vendor_rows"))
    store = TableStore(spark, f"{scratch}/raw")
    store.publish(read_table(spark, tables, "stored_prices"), jobs.RAW_TABLE)
    first = sorted(tuple(r) for r in jobs.ingest_prices(spark, runs, files, rows, store, f"{scratch}/csv").collect())
    second = sorted(tuple(r) for r in jobs.ingest_prices(spark, runs, files, rows, store, f"{scratch}/csv").collect())
    assert first == second


def test_a_snapshot_writes_only_the_years_and_months_it_changes(spark, scratch):
    store = TableStore(spark, scratch)
    old, new = dt.date(2024, 5, 1), dt.date(2025, 1, 1)
    t = [dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3), dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)]

    def raw(close, stamp):
        return spark.createDataFrame([("A", new, None, None, None, D(close), None, None, stamp),
                                      ("B", old, None, None, None, D("9"), None, None, t[0])], RAW_PRICES)

    seen = []
    for close, stamp in zip("1234", t):
        jobs.publish_snapshot(raw(close, stamp), store)
        seen.append(store.parts(jobs.HISTORY_TABLE))
    assert set(seen[-1]) == {"open-2024", "open-2025", "closed-2025-01", "closed-2025-02"}
    assert len({parts["open-2024"] for parts in seen}) == 1  # nothing changed in that year
    assert len({parts["open-2025"] for parts in seen}) == 4
    assert seen[-1]["closed-2025-01"] == seen[1]["closed-2025-01"]
    expected = [("A", D("1"), t[0], t[1]), ("A", D("2"), t[1], t[2]), ("A", D("3"), t[2], t[3]), ("A", D("4"), t[3], None),
                ("B", D("9"), t[0], None)]
    again = jobs.publish_snapshot(raw("4", t[3]), store)
    assert sorted((r.symbol, r.close, r.valid_from, r.valid_to) for r in again.collect()) == expected
    assert store.parts(jobs.HISTORY_TABLE) == seen[-1]


def test_other_sessions_read_each_new_state_by_name(spark, scratch):
    store = TableStore(spark, scratch, database="warehouse_of_the_test")
    store.publish_parts(spark.range(4), "numbers", (F.col("id") % 2).cast("string"))
    elsewhere = spark.newSession()
    assert elsewhere.table("warehouse_of_the_test.numbers").count() == 4
    store.publish_parts(spark.range(10, 13), "numbers", F.lit("1"), replace=["1"])
    assert sorted(r.id for r in elsewhere.table("warehouse_of_the_test.numbers").collect()) == [0, 2, 10, 11, 12]
    assert sorted(r.id for r in store.read("numbers", ["0", "5"]).collect()) == [0, 2]
    assert store.read("numbers", ["5"]).count() == 0
    store.publish_parts(spark.range(0), "numbers", F.lit("1"), replace=["0", "1"])
    assert elsewhere.table("warehouse_of_the_test.numbers").count() == 0


def test_a_load_rewrites_only_the_years_it_touches(spark, scratch):
    store = TableStore(spark, scratch)
    old, new = dt.date(2024, 5, 1), dt.date(2025, 5, 1)
    stamp = dt.datetime(2025, 5, 2)
    raw = spark.createDataFrame([("A", old, None, None, None, D("1"), None, None, stamp),
                                 ("A", new, None, None, None, D("2"), None, None, stamp)], RAW_PRICES)
    jobs.publish_raw(store, raw)
    before = store.parts(jobs.RAW_TABLE)
    batch = spark.createDataFrame([("A", new, None, None, None, D("3"), None, None, stamp),
                                   ("B", new, None, None, None, D("4"), None, None, stamp)], RAW_PRICES) \
        .withColumn("_order", F.lit(0))
    result = jobs.upsert_stored_raw(store, batch)
    after = store.parts(jobs.RAW_TABLE)
    assert after["2024"] == before["2024"] and after["2025"] != before["2025"]
    assert sorted((r.symbol, r.price_date, r.close) for r in result.collect()) == [
        ("A", old, D("1")), ("A", new, D("3")), ("B", new, D("4"))]


def test_a_backfill_resumes_after_the_last_file(spark, data_root, scratch, monkeypatch):
    tables = f"{data_root}/sf0.001"
    raw, versions, loads = (read_table(spark, tables, n) for n in ("stored_prices", "price_versions", "price_loads"))
    whole = jobs.history_from_loads(spark, raw, versions, loads, TableStore(spark, f"{scratch}/whole"))
    expected = sorted(repr(tuple(r)) for r in whole.collect())
    one_pass = hist.snapshot_sequence(versions, raw, ld.accepted_load_rows(loads))
    assert sorted(repr(tuple(r)) for r in one_pass.collect()) == expected

    snapshot, calls = jobs.publish_snapshot, []

    def breaks_off(*args, **kwargs):  # after the second file's raw table was written
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("lost")
        return snapshot(*args, **kwargs)

    monkeypatch.setattr(jobs, "publish_snapshot", breaks_off)
    with pytest.raises(RuntimeError, match="lost"):
        jobs.history_from_loads(spark, raw, versions, loads, TableStore(spark, f"{scratch}/split"))
    resumed = jobs.history_from_loads(spark, raw, versions, loads, TableStore(spark, f"{scratch}/split"))
    assert sorted(repr(tuple(r)) for r in resumed.collect()) == expected


def test_a_backfilled_file_writes_its_own_rows_only_and_shows_at_once(spark, scratch, monkeypatch):
    day, stamps = dt.date(2025, 1, 1), [dt.datetime(2025, 12, 1) + dt.timedelta(n) for n in range(9)]
    days = [day + dt.timedelta(n) for n in range(200)]
    raw = spark.createDataFrame([("A", d, None, None, None, D("1"), None, None, stamps[1]) for d in [*days, days[0]]], RAW_PRICES)
    opened = [("A", d, None, None, None, D("1"), None, None, u, u, u, None, "x") for d, u in zip(days, (stamps[0], None, stamps[8]))]
    history = spark.createDataFrame(opened, PRICE_HISTORY)
    # Per file, the places of its bars and its stamp: restated bars, open versions without a stamp, an old stamp, new bars.
    files = [([0, 1, 2], 2), ([0, 3, 250], 4), ([0, 250], 3), ([0, 1, 2, 250, 251], 5), ([4], 6), ([5], 7)]
    loads = spark.createDataFrame(
        [(f"desk's/{n}.csv", day + dt.timedelta(n), "A", str(day + dt.timedelta(bar)), *[None] * 3, str(n + 2), *[None] * 2,
          str(stamps[stamp])) for n, (bars, stamp) in enumerate(files) for bar in bars], PRICE_LOADS)
    store, snapshot, shown = TableStore(spark, scratch), jobs.publish_snapshot, []

    def rows_of(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    def observed(*args, **kwargs):
        result = snapshot(*args, **kwargs)
        shown.append((rows_of(store.read(jobs.RAW_TABLE)), rows_of(store.read(jobs.HISTORY_TABLE))))
        return result

    monkeypatch.setattr(jobs, "publish_snapshot", observed)
    final = rows_of(jobs.history_from_loads(spark, raw, history, loads, store))
    history = hist.price_history_snapshot(history, raw)
    expected = [(rows_of(raw), rows_of(history))]
    for n in range(len(files)):
        raw = ld.replay_price_loads(raw, loads.where(F.col("batch_file") == f"desk's/{n}.csv")).localCheckpoint()
        history = hist.price_history_snapshot(history, raw).localCheckpoint()
        expected.append((rows_of(raw), rows_of(history)))
    assert shown == expected
    assert (rows_of(store.read(jobs.RAW_TABLE)), final) == expected[-1]
    assert store.read(jobs.LEDGER_TABLE).count() == len(files)
    for table, rows in ((jobs.RAW_TABLE, len(expected[-1][0])), (jobs.HISTORY_TABLE, len(final))):
        written = [t.tableName for t in spark.sql(f"SHOW TABLES IN `{store.database}`").collect()
                   if not t.isTemporary and t.tableName.startswith(f"{table}_")]
        assert sum(store.read(t).count() for t in written) < 3 * rows  # at the start, per file, and at the end


def test_a_mart_refresh_equals_a_rebuild_and_leaves_other_years(spark, scratch):
    store = TableStore(spark, scratch)
    draw = random.Random(2)

    def bars(symbol, days, start=dt.date(2023, 12, 1)):
        return [(symbol, start + dt.timedelta(n), None, None, None, D(str(draw.randrange(1, 99))), None, None, None) for n in days]

    def rows_of(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    rows = bars("AAA", range(0, 500)) + bars("aaa", range(480, 500)) + bars("BBB", range(0, 450))
    prior = spark.createDataFrame(rows, RAW_PRICES)
    jobs.publish_mart(ind.price_mart_unsorted(prior), prior, store)
    first = store.parts(jobs.MART_TABLE)

    new = bars("AAA", range(500, 503)) + bars("CCC", range(500, 502))
    rows += new
    refreshed = jobs.incremental_mart_refresh(spark.createDataFrame(new, RAW_PRICES), store)
    assert rows_of(refreshed) == rows_of(ind.price_mart_unsorted(spark.createDataFrame(rows, RAW_PRICES)))
    second = store.parts(jobs.MART_TABLE)
    assert {year for year in first if first[year] != second[year]} == {"2025"}

    restated = bars("BBB", [400]) + bars("AAA", [503])  # day 400 lies in 2025
    rows = [r for r in rows if r[:2] != restated[0][:2]] + restated
    raw = spark.createDataFrame(rows, RAW_PRICES)
    refreshed = jobs.incremental_mart_refresh(spark.createDataFrame(restated, RAW_PRICES), store, raw=raw)
    assert rows_of(refreshed) == rows_of(ind.price_mart_unsorted(raw))
    assert rows_of(store.read(jobs.CARRY_TABLE)) == rows_of(ind.last_rows(raw))
    assert store.parts(jobs.MART_TABLE)["2023"] == first["2023"]
