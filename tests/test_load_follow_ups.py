"""What follows a load: changed mart rows, loads taken back, and the whole warehouse night."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from candlewick.operators.indicators import price_mart_unsorted
from candlewick.operators.merge import row_changes
from candlewick.plans import jobs
from candlewick.schemas import PRICE_LOADS, RAW_PRICES, SESSION_CHANNELS, SESSION_STAMPS
from candlewick.sources.tables import TableStore
from helpers import D, day

STAMP = dt.datetime(2025, 3, 10)


def file_rows(name, number, bars):
    """Rows of a batch file as text, from (symbol, day number, close)."""
    return [(name, day(number), symbol, str(day(n)), None, None, None, close, None, None, f"{day(number)} 06:00:00")
            for symbol, n, close in bars]


@pytest.fixture()
def raw(spark):
    bars = [("A", n, str(n)) for n in range(1, 10)] + [("A", 3, "33"), ("b", 1, "5"), ("C", 1, "7")]
    return spark.createDataFrame([(s, day(n), None, None, None, D(c), None, None, STAMP) for s, n, c in bars], RAW_PRICES)


@pytest.fixture()
def files():
    return {"one": file_rows("one", 11, [("A", 10, "10"), ("A", 4, "44"), ("N", 1, "1"), ("C", 1, "7")]),
            "two": file_rows("two", 12, [("A", 4, "45"), ("b", 2, None), ("b", 1, "6")]),
            "bad": file_rows("bad", 13, [("A", 5, "9"), ("A", 5, "8")])}


def loads_of(spark, files, *names):
    return spark.createDataFrame([row for name in names for row in files[name]], PRICE_LOADS)


def counted(df):
    return Counter(tuple(row) for row in df.collect())


def test_row_changes_count_copies_and_nulls(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    new = spark.createDataFrame([(1, None), (2, "x"), (3, "z"), (3, "z")], "a int, b string")
    assert counted(row_changes(old, new)) == {("removed", 1, None): 1, ("removed", 3, "y"): 1, ("added", 3, "z"): 2}


def test_changed_mart_rows_lead_from_the_old_mart_to_the_new_one(spark, scratch, raw, files):
    store = TableStore(spark, f"{scratch}/mart-changes")
    jobs.publish_raw(store, raw)
    jobs.publish_mart(price_mart_unsorted(raw), raw, store)
    loads = loads_of(spark, files, "one", "two", "bad")
    changes = jobs.load_and_refresh_mart(spark, loads, store).collect()
    mart = counted(price_mart_unsorted(raw))
    for row in changes:
        mart[tuple(row)[1:]] += 1 if row.change == "added" else -1
    assert +mart == counted(price_mart_unsorted(store.read(jobs.RAW_TABLE))) and min(mart.values()) == 0
    assert "C" not in {row.symbol for row in changes}  # its bar only got a new stamp
    assert jobs.load_and_refresh_mart(spark, loads, store).isEmpty()


def test_an_undone_file_leaves_no_trace(spark, scratch, raw, files):
    loads = loads_of(spark, files, "one", "two", "bad")
    store = TableStore(spark, f"{scratch}/undo")
    everything = counted(jobs.load_batch_files(spark, loads, store, raw=raw))
    assert counted(jobs.undo_batch_file(loads, store, raw, "bad")) == everything
    only_two = counted(jobs.load_batch_files(spark, loads_of(spark, files, "two"), TableStore(spark, f"{scratch}/two"), raw=raw))
    for _ in range(2):
        assert counted(jobs.undo_batch_file(loads, store, raw, "one")) == only_two
    assert counted(jobs.load_batch_files(spark, loads, store)) == only_two  # a restarted load skips it
    assert counted(jobs.undo_batch_file(loads, store, raw, "two")) == counted(raw)


def test_a_second_night_leaves_the_warehouse_as_it_was(spark, scratch, raw, files):
    channels = spark.createDataFrame([(1, "s", "web")], SESSION_CHANNELS)
    stamps = spark.createDataFrame([("s", STAMP), ("s", STAMP), ("t", STAMP)], SESSION_STAMPS)
    store = TableStore(spark, f"{scratch}/warehouse")
    loads = loads_of(spark, files, "one", "two", "bad")
    for start in (raw, None):
        jobs.warehouse_night(spark, loads, channels, stamps, store, raw=start)
        found = {row.table_name: (row.rows, row.latest_date)
                 for row in jobs.table_inventory(spark.newSession(), store.database).collect()}
        models = dict.fromkeys(["raw_prices", "staged_prices", "price_features", "price_mart"], (15, day(10)))
        # The repeated bar of day 3 has two rows of one stamp, and so two versions.
        assert found == models | {"price_history": (15, day(10)), "session_summary": (1, STAMP.date())}
