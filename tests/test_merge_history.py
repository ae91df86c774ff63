"""Upserts, load replays and the type-2 history."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from candlewick.operators import history as hist
from candlewick.operators import merge
from candlewick.schemas import PRICE_HISTORY, RAW_PRICES
from helpers import D, day

T0, T1, T2, T3 = (dt.datetime(2025, 3, 10, h) for h in (0, 1, 2, 3))


def raw_df(spark, rows):
    """rows: (symbol, day number, close text or None, stamp)."""
    return spark.createDataFrame([(s, day(n), None, None, None, D(c), None, None, t) for s, n, c, t in rows], RAW_PRICES)


def batch_df(spark, rows, order=0):
    return raw_df(spark, rows).withColumn("_order", F.lit(order))


def as_set(df, cols=("symbol", "price_date", "close", "ingested_at")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_is_unconditional(spark):
    target = raw_df(spark, [("A", 1, "10", T1), ("A", 2, "11", T1), ("A", 3, "13", T1), ("A", 4, "14", T1)])
    batch = raw_df(spark, [("A", 2, "12", T2), ("A", 3, None, T2), ("A", 4, "9", T0), ("B", 1, "5", T2)])
    got = as_set(merge.upsert(target, batch))
    assert got == [("A", day(1), D("10"), T1), ("A", day(2), D("12"), T2), ("A", day(3), None, T2),
                   ("A", day(4), D("9"), T0), ("B", day(1), D("5"), T2)]
    again = merge.upsert(merge.upsert(target, batch), batch)
    assert as_set(again) == got
    assert as_set(merge.upsert(target, raw_df(spark, []))) == as_set(target)


def test_ordered_batches_equal_one_by_one_application(spark):
    rng = random.Random(11)
    target = raw_df(spark, [("A", n, str(n), T0) for n in range(1, 8)] + [("A", 3, "33", T0)])
    batches = []
    for i in range(5):
        keys = rng.sample(range(1, 12), 5)
        batches.append(batch_df(spark, [("A", k, None if rng.random() < 0.2 else str(rng.randint(1, 99)),
                                         T0 + dt.timedelta(minutes=rng.randint(0, 500))) for k in keys], order=i))
    stepwise = target
    for b in batches:
        stepwise = spark.createDataFrame(merge.upsert(stepwise, b.drop("_order")).collect(), RAW_PRICES)
    combined = batches[0]
    for b in batches[1:]:
        combined = combined.unionByName(b)
    assert as_set(merge.apply_batches(target, combined)) == as_set(stepwise)


def test_repeated_batch_keys_are_found(spark):
    batches = batch_df(spark, [("A", 1, "1", T1), ("A", 1, "2", T1), ("A", 2, "1", T1)]).withColumn("batch", F.lit("x"))
    assert [(r.batch, r.repeated_keys) for r in merge.repeated_key_batches(batches, "batch").collect()] == [("x", 1)]


def versions(df):
    return sorted((r.symbol, r.close, r.valid_from, r.valid_to) for r in df.collect())


def snapshot(spark, history, raw):
    return spark.createDataFrame(hist.price_history_snapshot(history, raw).collect(), PRICE_HISTORY)


def test_three_loads_and_a_replay(spark):
    load1 = raw_df(spark, [("A", 1, "10", T1), ("B", 1, "20", T1), ("C", 1, "30", T1), ("D", 1, "40", T1)])
    load2 = raw_df(spark, [("A", 1, "11", T2), ("B", 1, "20", T2), ("C", 1, "31", T1), ("E", 1, "50", T2)])
    load3 = raw_df(spark, [("A", 1, "12", T3), ("B", 1, "20", T2), ("C", 1, "32", T0), ("E", 1, "50", T2)])
    h = spark.createDataFrame([], PRICE_HISTORY)
    for load in (load1, load2, load3):
        h = snapshot(spark, h, load)
    expected = [("A", D("10"), T1, T2), ("A", D("11"), T2, T3), ("A", D("12"), T3, None),
                ("B", D("20"), T1, T2), ("B", D("20"), T2, None), ("C", D("30"), T1, None),
                ("D", D("40"), T1, None), ("E", D("50"), T2, None)]
    assert versions(h) == sorted(expected, key=lambda r: (r[0], r[1], r[2]))
    assert versions(snapshot(spark, h, load3)) == versions(h)


def test_scd_id_is_md5_of_key_and_stamp(spark):
    h = hist.initial_history_snapshot(raw_df(spark, [("A", 1, "10", dt.datetime(2025, 3, 10, 1, 2, 3, 4))])).collect()[0]
    import hashlib
    assert h.scd_id == hashlib.md5(b"A2025-03-01|2025-03-10 01:02:03.000004").hexdigest()
    assert h.updated_at == h.valid_from == h.ingested_at and h.valid_to is None


def test_null_stamps_never_count_and_identical_rows_count_once(spark):
    raw = raw_df(spark, [("A", 1, "1", None), ("B", 1, "2", T1), ("B", 1, "2", T1), ("B", 1, "3", T1)])
    got = hist.initial_history_snapshot(raw)
    assert sorted((r.symbol, r.close) for r in got.collect()) == [("B", D("2")), ("B", D("3"))]


def test_changes_list_inserts_and_updates(spark):
    h = snapshot(spark, spark.createDataFrame([], PRICE_HISTORY), raw_df(spark, [("A", 1, "1", T1)]))
    changes = hist.history_changes(h, raw_df(spark, [("A", 1, "2", T2), ("B", 1, "1", T1)])).collect()
    assert sorted((r.change_type, r.symbol, r.closed) for r in changes) == [("insert", "B", 0), ("update", "A", 1)]


def test_snapshot_sequence_equals_snapshot_after_every_batch(spark):
    rng = random.Random(5)
    raw = raw_df(spark, [(s, n, str(n), T1) for s in "AB" for n in range(1, 5)] + [("A", 2, "9", T1)])
    history = snapshot(spark, spark.createDataFrame([], PRICE_HISTORY), raw_df(spark, [("A", 1, "0", T0)]))
    batches = []
    for i in range(4):
        rows = [(s, n, str(rng.randint(1, 9)), rng.choice([T0, T1, T2, T3, None]))
                for s in "ABC" for n in rng.sample(range(1, 6), 3)]
        batches.append(batch_df(spark, rows, order=i))
    r, h = raw, snapshot(spark, history, raw)
    for b in batches:
        r = spark.createDataFrame(merge.upsert(r, b.drop("_order")).collect(), RAW_PRICES)
        h = snapshot(spark, h, r)
    combined = batches[0]
    for b in batches[1:]:
        combined = combined.unionByName(b)
    one_pass = hist.snapshot_sequence(history, raw, combined)
    cols = ["symbol", "price_date", "close", "ingested_at", "valid_from", "valid_to", "scd_id"]
    assert sorted(tuple(x[c] for c in cols) for x in one_pass.collect()) == sorted(tuple(x[c] for c in cols) for x in h.collect())


def history_rows(spark, rows):
    """rows: (symbol, day, close, valid_from, valid_to)."""
    return spark.createDataFrame([(s, day(n), None, None, None, D(c), None, None, f, f, f, t, None)
                                  for s, n, c, f, t in rows], PRICE_HISTORY)


def test_integrity_problems(spark):
    h = history_rows(spark, [
        ("A", 1, "1", T0, T1), ("A", 1, "1", T1, None),                 # fine
        ("B", 1, "1", T0, None), ("B", 1, "1", T1, None),                # two open, overlapping
        ("C", 1, "1", T0, T2), ("C", 1, "1", T1, T3),                    # overlap
        ("D", 1, "1", T2, T1),                                           # empty interval
        ("E", 1, "1", None, None),                                       # no start
        ("F", 1, "1", T0, T1), ("F", 1, "1", T0, T1),                    # repeated version
    ])
    got = sorted((r.symbol, r.problem, r.versions) for r in hist.history_integrity_check(h).collect())
    assert got == [("B", "many_open", 2), ("B", "overlap", 2), ("C", "overlap", 2), ("D", "bad_interval", 1),
                   ("E", "null_from", 1), ("F", "overlap", 2)]


def test_restatements_and_as_of(spark):
    h = history_rows(spark, [("A", 1, "1", T0, T1), ("A", 1, "1", T1, T2), ("A", 1, "2", T2, None)])
    rest = hist.price_restatements(h).collect()
    assert [(r.previous_close, r.close, r.changed) for r in rest] == [(D("1"), D("2"), ["close"])]
    assert [r.close for r in hist.history_as_of(h, dt.datetime(2025, 3, 10, 1, 30)).collect()] == [D("1")]


def test_reconcile_classifies_disagreements(spark):
    h = history_rows(spark, [("A", 1, "1", T1, None), ("B", 1, "1", T1, None), ("C", 1, "1", T1, None),
                             ("D", 1, "1", T1, None)])
    raw = raw_df(spark, [("A", 1, "1", T1), ("B", 1, "1", T2), ("C", 1, "5", T1), ("E", 1, "1", T1)])
    got = sorted((r.symbol, r.status) for r in hist.history_reconcile(raw, h).collect())
    assert got == [("B", "pending"), ("C", "drift"), ("D", "orphan"), ("E", "new")]


def test_new_keys_with_old_stamps_get_their_version(spark):
    h = snapshot(spark, spark.createDataFrame([], PRICE_HISTORY), raw_df(spark, [("A", 1, "1", T2)]))
    later = hist.price_history_snapshot(h, raw_df(spark, [("A", 1, "1", T2), ("D", 1, "8", T0)]))
    assert sorted((r.symbol, r.valid_from) for r in later.collect()) == [("A", T2), ("D", T0)]


def test_empty_intervals_overlap_only_their_copies(spark):
    row = lambda close, end: ("A", dt.date(2025, 3, 1), None, None, None, D(close), None, None, T1, T1, T1, end, "x")
    check = lambda rows: {(r.problem, r.versions) for r in hist.history_integrity_check(
        spark.createDataFrame(rows, PRICE_HISTORY)).collect()}
    assert check([row("1", T1), row("2", T1)]) == {("bad_interval", 2)}
    assert check([row("1", T1), row("1", T1)]) == {("bad_interval", 2), ("overlap", 2)}
    assert check([row("1", T3), row("2", T2)]) == {("overlap", 2)}


def test_version_ids_and_texts_do_not_depend_on_the_session_time_zone(spark):
    from candlewick.functions.parsing import ntz_text
    wall = dt.datetime(2026, 3, 8, 2, 30, 0, 120000)  # inside a daylight-saving gap in some zones
    df = spark.createDataFrame([(wall,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(ntz_text("t")).collect()[0][0] == "2026-03-08 02:30:00.120000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_versions_without_new_values_are_joined(spark):
    def version(start, end, close, name):
        return ("A", day(1), None, None, None, D(close), None, None, start, start, start, end, name)

    history = spark.createDataFrame([
        version(T0, T1, "1", "a"), version(T0, T1, "1", "a"), version(T1, T2, "1", "b"),  # a copy, then a re-stamp
        version(T2, T3, "2", "c"), version(T3, None, "1", "d"),
        version(T1, T1, "1", "empty"), version(None, T1, "1", "unknown"),
    ], PRICE_HISTORY)
    merged = hist.merge_restamped_versions(history)
    got = {(r.scd_id, r.valid_from, r.valid_to, r.updated_at) for r in merged.collect()}
    assert got == {("b", T0, T2, T1), ("c", T2, T3, T2), ("d", T3, None, T3), ("empty", T1, T1, T1), ("unknown", None, T1, None)}
    assert merged.count() == 5
    assert sorted(hist.merge_restamped_versions(merged).collect(), key=str) == sorted(merged.collect(), key=str)
