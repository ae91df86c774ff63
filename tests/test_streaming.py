"""Streaming jobs give the batch results whatever the micro-batch split, and a
restart continues without applying anything twice."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candlewick.operators import loads as ld
from candlewick.operators import sessions as ses
from candlewick.operators import vendor as vd
from candlewick.operators import merge
from candlewick.schemas import INGEST_RUNS, PRICE_LOADS, RAW_PRICES, SESSION_STAMPS, VENDOR_FILES, VENDOR_ROWS
from candlewick.sources.tables import TableStore, read_table
from candlewick.streaming import jobs as streams


def split_table(path, out_dir, parts, shuffle_seed=None):
    """Write a table's rows into ``parts`` files, in stored order or shuffled."""
    table = pq.read_table(path)
    order = list(range(table.num_rows))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(order)
    table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_session_stream_with_restart(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    channels = read_table(spark, tables, "session_channels")
    landing = f"{scratch}/stamps"
    files = split_table(f"{tables}/session_stamps.parquet", f"{scratch}/all", 4)
    os.makedirs(landing)
    store = TableStore(spark, f"{scratch}/analytics")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, f"{landing}/{os.path.basename(f)}")
        stamps = streams.table_stream(spark, landing, SESSION_STAMPS, max_files_per_trigger=1)
        streams.run_session_stream(spark, stamps, channels, store, f"{scratch}/ck").awaitTermination()
    expected = ses.session_summary(channels, read_table(spark, tables, "session_stamps"))
    assert rows_of(TableStore(spark, f"{scratch}/analytics").read("session_summary")) == rows_of(expected)


def test_price_load_stream_in_any_order(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw = read_table(spark, tables, "stored_prices")
    split_table(f"{tables}/price_loads.parquet", f"{scratch}/loads", 5, shuffle_seed=3)
    loads = streams.table_stream(spark, f"{scratch}/loads", PRICE_LOADS, max_files_per_trigger=1)
    store = TableStore(spark, f"{scratch}/raw")
    streams.run_price_load_stream(spark, loads, raw, store, f"{scratch}/ck").awaitTermination()
    expected = ld.replay_price_loads(raw, read_table(spark, tables, "price_loads"))
    assert rows_of(store.read("raw_prices")) == rows_of(expected)


def test_vendor_stream_in_any_order(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    runs, files, raw = (read_table(spark, tables, n) for n in ("ingest_runs", "vendor_files", "stored_prices"))
    split_table(f"{tables}/vendor_rows.parquet", f"{scratch}/rows", 4, shuffle_seed=9)
    rows = streams.table_stream(spark, f"{scratch}/rows", VENDOR_ROWS, max_files_per_trigger=1)
    store = TableStore(spark, f"{scratch}/raw")
    streams.run_vendor_stream(spark, rows, runs, files, raw, store, f"{scratch}/ck").awaitTermination()
    batches = vd.run_batches(runs, files, read_table(spark, tables, "vendor_rows"))
    rejected = merge.repeated_key_batches(batches, "run_id").select("run_id")
    expected = merge.apply_batches(raw, batches.join(rejected, "run_id", "left_anti"))
    assert rows_of(store.read("raw_prices")) == rows_of(expected)


def test_a_vendor_run_waits_for_all_rows_of_its_files(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    runs, files, raw, landed = (read_table(spark, tables, n) for n in ("ingest_runs", "vendor_files", "stored_prices", "vendor_rows"))
    batches = vd.run_batches(runs, files, landed)
    rejected = merge.repeated_key_batches(batches, "run_id").select("run_id")
    accepted = batches.join(rejected, "run_id", "left_anti")
    held = accepted.orderBy(F.desc("_order")).first().run_id  # the last run, which no other overwrites
    incomplete = files.where(F.col("run_id") == held).select("file_id").first().file_id
    expected_rows = landed.groupBy("file_id").agg((F.count(F.lit(1)) + (F.col("file_id") == incomplete).cast("int")).alias("expected"))
    split_table(f"{tables}/vendor_rows.parquet", f"{scratch}/rows", 1)
    store = TableStore(spark, f"{scratch}/raw")
    streams.run_vendor_stream(spark, streams.table_stream(spark, f"{scratch}/rows", VENDOR_ROWS), runs, files, raw, store,
                              f"{scratch}/ck", expected_rows).awaitTermination()
    got = rows_of(store.read("raw_prices"))
    assert got == rows_of(merge.apply_batches(raw, accepted.where(F.col("run_id") != held)))
    assert got != rows_of(merge.apply_batches(raw, accepted))


def test_price_load_stream_restart_applies_nothing_twice(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw = read_table(spark, tables, "stored_prices")
    files = split_table(f"{tables}/price_loads.parquet", f"{scratch}/all", 4, shuffle_seed=5)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    store = TableStore(spark, f"{scratch}/raw")
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.link(f, f"{landing}/{os.path.basename(f)}")
        loads = streams.table_stream(spark, landing, PRICE_LOADS, max_files_per_trigger=2)
        streams.run_price_load_stream(spark, loads, raw, store, f"{scratch}/ck").awaitTermination()
    expected = ld.replay_price_loads(raw, read_table(spark, tables, "price_loads"))
    assert rows_of(TableStore(spark, f"{scratch}/raw").read("raw_prices")) == rows_of(expected)


def test_a_listed_file_waits_for_all_its_rows(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw, landed = read_table(spark, tables, "stored_prices"), read_table(spark, tables, "price_loads")
    sizes = landed.groupBy("batch_file").count().orderBy("batch_file").collect()
    held = sizes[0].batch_file
    expected_rows = spark.createDataFrame([(r.batch_file, r["count"] + (r.batch_file == held)) for r in sizes],
                                          "batch_file string, expected long")
    split_table(f"{tables}/price_loads.parquet", f"{scratch}/loads", 2, shuffle_seed=3)
    loads = streams.table_stream(spark, f"{scratch}/loads", PRICE_LOADS, max_files_per_trigger=1)
    store = TableStore(spark, f"{scratch}/raw")
    streams.run_price_load_stream(spark, loads, raw, store, f"{scratch}/ck", expected_rows).awaitTermination()
    others = landed.where(F.col("batch_file") != held)
    assert rows_of(store.read("raw_prices")) == rows_of(ld.replay_price_loads(raw, others))


def test_a_crash_does_not_keep_bars_of_a_spoiled_file(spark, scratch, monkeypatch):
    header = ["Date", "Open", "High", "Low", "Close"]
    at = dt.datetime(2025, 3, 10, 1)
    runs = spark.createDataFrame([(1, "d", dt.date(2025, 3, 10), 1, "AAA", 3, at)], INGEST_RUNS)
    files = spark.createDataFrame([(1, 1, "AAA", at, header, None)], VENDOR_FILES)
    base, store = spark.createDataFrame([], RAW_PRICES), TableStore(spark, f"{scratch}/raw")
    rebuild = streams.jobs.rebuild_stored_keys

    def land_and_run(row_no, date):
        row = spark.createDataFrame([(1, row_no, [date, "1", "1", "1", "1"])], VENDOR_ROWS)
        row.coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        start()

    def start():
        rows = streams.table_stream(spark, f"{scratch}/rows", VENDOR_ROWS)
        streams.run_vendor_stream(spark, rows, runs, files, base, store, f"{scratch}/ck").awaitTermination()

    def lost(*args):
        raise RuntimeError("lost")

    land_and_run(0, "2025-03-07")
    assert store.read("raw_prices").count() == 1
    monkeypatch.setattr(streams.jobs, "rebuild_stored_keys", lost)
    with pytest.raises(StreamingQueryException):
        land_and_run(1, "not-a-date")
    monkeypatch.setattr(streams.jobs, "rebuild_stored_keys", rebuild)
    start()
    assert store.read("raw_prices").count() == 0
