"""Return statistics, forward returns, revised flags, candles, bar timelines and cohorts."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.operators import history as hist
from candlewick.operators import serving as sv
from candlewick.operators import sessions as ses
from candlewick.operators import signals as sig
from candlewick.operators.indicators import price_mart_unsorted
from candlewick.plans import jobs, vendor
from candlewick.schemas import PRICE_HISTORY, RAW_PRICES
from candlewick.sources.tables import TableStore, read_table
from helpers import D, as_multiset, day, stamp


def bars(spark, rows):
    """rows: (symbol, day number, close text or None)."""
    return spark.createDataFrame(
        [(s, day(n), None, None, None, D(c), None, None, stamp(1)) for s, n, c in rows], RAW_PRICES)


def versions(spark, rows):
    """rows: (symbol, day number, close text, start hour, end hour or None)."""
    data = []
    for symbol, n, close, start, end in rows:
        values = {"symbol": symbol, "price_date": day(n), "close": D(close), "ingested_at": stamp(start),
                  "updated_at": stamp(start), "valid_from": stamp(start), "valid_to": end and stamp(end), "scd_id": f"v{start}"}
        data.append(tuple(values.get(f.name) for f in PRICE_HISTORY.fields))
    return spark.createDataFrame(data, PRICE_HISTORY)


def test_return_stats_skip_nulls_and_zeros(spark):
    raw = bars(spark, [("a", 1, "10"), ("A", 2, "11"), ("A", 9, "0"), ("A", 10, "5"), ("A", 11, None), ("A", 12, "6"), ("B", 1, "3")])
    rows = {r.symbol: r for r in sig.symbol_return_stats(raw).collect()}
    assert (rows["A"].last_date, rows["A"].returns) == (day(12), 2)  # +10 % and -100 %
    assert rows["A"].mean_return_pct == pytest.approx(-45)
    assert rows["A"].stddev_return_pct == pytest.approx(110 / 2 ** 0.5)
    assert (rows["B"].returns, rows["B"].mean_return_pct, rows["B"].stddev_return_pct) == (0, None, None)


def test_return_stats_of_the_last_rows(spark):
    raw = bars(spark, [("A", 1, "10"), ("A", 2, "20"), ("A", 3, "22"), ("A", 4, "33"), ("B", 1, "1")])
    rows = {r.symbol: r for r in sig.symbol_return_stats(raw, last_rows=2).collect()}
    assert (rows["A"].returns, rows["A"].mean_return_pct) == (2, pytest.approx(30))
    assert rows["B"].returns == 0
    with pytest.raises(ValueError):
        sig.symbol_return_stats(raw, last_rows=0)


def test_forward_returns_look_five_rows_ahead(spark):
    # Rising closes: the flag is off on the first five rows and on from the sixth.
    raw = bars(spark, [("A", n, str(10 * n)) for n in range(1, 13)])
    rows = {r.bull_signal_cross: r for r in sig.signal_forward_returns(raw).collect()}
    assert (rows[0].rows, rows[0].measured, rows[0].up_share) == (5, 5, 1.0)
    assert rows[0].mean_forward_pct == pytest.approx(sum(500 / n for n in range(1, 6)) / 5)
    assert (rows[1].rows, rows[1].measured) == (7, 2)
    assert rows[1].mean_forward_pct == pytest.approx((500 / 6 + 500 / 7) / 2)


def test_revised_flags(spark):
    closes = ["10", "10", "10", "10", "10", "20"]
    old = versions(spark, [("A", n, c, 2, 6 if n == 6 else None) for n, c in enumerate(closes, 1)] + [("A", 6, "5", 6, None)])
    new = bars(spark, [("A", n, c) for n, c in enumerate([*closes[:5], "5"], 1)] + [("A", 7, "99")])
    assert [tuple(r) for r in sig.signal_revisions(new, old, stamp(3)).collect()] == [("A", day(6), 1, 0, D("20"), D("5"))]
    assert sig.signal_revisions(new, old, stamp(7)).count() == 0


def test_candles_take_the_row_loaded_last(spark):
    def bar(symbol, date, o, h, lo, c, v, hour):
        return symbol, dt.date.fromisoformat(date), D(o), D(h), D(lo), D(c), None, D(v), hour and stamp(hour)
    rows = [bar("a", "2025-03-03", "1", "9", "1", "2", "5", 1),     # a Monday
            bar("A", "2025-03-03", None, "3", "2", "3", None, 2),   # replaces it
            bar("A", "2025-03-04", "4", "5", "3", "4", "7", None),
            bar("A", "2025-03-09", "6", None, "6", None, "1", 1),   # the Sunday
            bar("A", "2025-03-10", None, None, None, None, None, 1)]
    raw = spark.createDataFrame(rows + rows[:2], RAW_PRICES)
    assert sorted(tuple(r) for r in sv.price_candles(raw).collect()) == [
        ("A", dt.date(2025, 3, 3), 3, D("4"), D("5"), D("2"), D("4"), D("8")),
        ("A", dt.date(2025, 3, 10), 1, None, None, None, None, None)]
    month = sv.price_candles(raw, "month").collect()
    assert [(r.period_start, r.days, r.close) for r in month] == [(dt.date(2025, 3, 1), 4, D("4"))]
    with pytest.raises(ValueError):
        sv.price_candles(raw, "day")


def test_timeline_names_changed_measures(spark):
    rows = [("A", 1, "1", 1, 2), ("A", 1, "1", 2, 3), ("A", 1, "2", 3, None), ("a", 1, "1", 1, None)]
    history = versions(spark, rows + rows[:1])
    out = hist.history_key_timeline(history, "A", day(1)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.changed) for r in out] == [
        (1, stamp(1), None), (2, stamp(2), []), (3, stamp(3), ["close"])]
    assert hist.history_key_timeline(history).count() == 4
    assert hist.history_key_timeline(history, "B").count() == 0


def test_retention_counts_users_once_a_week(spark):
    monday = dt.datetime(2025, 3, 3)
    starts = [("u", 0), ("u", 6), ("u", 14), ("v", 1), ("w", 7), (None, 0), ("x", None)]
    summary = spark.createDataFrame(
        [(u, None if d is None else monday + dt.timedelta(days=d)) for u, d in starts], "userId string, session_start timestamp_ntz")
    first, second = monday.date(), monday.date() + dt.timedelta(days=7)
    assert sorted(tuple(r) for r in ses.user_retention_cohorts(summary).collect()) == [
        (first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_second_night_changes_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    inputs = [read_table(spark, tables, name) for name in ("ingest_runs", "vendor_files", "vendor_rows")]
    store = TableStore(spark, f"{scratch}/night")

    def night():
        mart = jobs.nightly_price_run(spark, *inputs, store, f"{scratch}/csv", raw=read_table(spark, tables, "stored_prices"),
                                      history=read_table(spark, tables, "price_versions"))
        return [as_multiset(df.collect(), df.columns) for df in (mart, store.read(jobs.RAW_TABLE), store.read(jobs.HISTORY_TABLE))]

    first = night()
    expected = price_mart_unsorted(vendor.ingest_prices(spark, tables))
    assert first[0] == as_multiset(expected.collect(), expected.columns)
    assert night() == first
