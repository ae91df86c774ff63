"""Vendor-file cleaning, batch-file typing and batch CSV files."""

from __future__ import annotations

import datetime as dt
import os

from candlewick.operators import loads as ld
from candlewick.operators import vendor as vd
from candlewick.schemas import INGEST_RUNS, PRICE_LOADS, RAW_PRICES, VENDOR_FILES, VENDOR_ROWS
from candlewick.sources.batch_csv import read_batch_csv, type_batch, write_run_batches
from helpers import D

FETCHED = dt.datetime(2025, 3, 10, 1, 15, 0, 123456)
FLAT = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]


def runs_df(spark, rows):
    return spark.createDataFrame(rows, INGEST_RUNS)


def run(run_id, tickers, desk="desk-a", run_date=dt.date(2025, 3, 10), attempt=1, lookback=3):
    return (run_id, desk, run_date, attempt, tickers, lookback, dt.datetime(2025, 3, 10, 1, attempt))


def vendor(spark, files, rows):
    f = spark.createDataFrame([(fid, rid, sym, FETCHED, header, group) for fid, rid, sym, header, group in files],
                              VENDOR_FILES)
    r = spark.createDataFrame(rows, VENDOR_ROWS)
    return f, r


def test_ticker_setting_is_split_trimmed_and_upper_cased(spark):
    runs = runs_df(spark, [run(1, " aaa, ,BBB "), run(2, "x,x"), run(3, " , ")])
    got = sorted((r.run_id, r.position, r.symbol) for r in vd.requested_symbols(runs).collect())
    assert got == [(1, 1, "AAA"), (1, 2, "BBB"), (2, 1, "X"), (2, 2, "X")]


def test_header_names_are_normalized(spark):
    files, _ = vendor(spark, [(1, 1, "AAA", [" Adj Close ", "DATE", "VOLUME", "Dividends"], None)], [])
    names = [r.name for r in vd.normalize_vendor_headers(files).orderBy("position").collect()]
    assert names == ["adj_close", "price_date", "volume", "dividends"]


def test_cleaning_rules(spark):
    runs = runs_df(spark, [run(1, "AAA,BBB,CCC,DDD,EEE")])
    files, rows = vendor(spark, [
        (10, 1, "AAA", ["Date", "Open", "High", "Low", "Close"], None),            # no adj close, no volume
        (11, 1, "BBB", FLAT, None),                                                  # NULL cells stay NULL
        (12, 1, "CCC", FLAT, None),                                                  # a bad date fails the file
        (13, 1, "DDD", ["Date", "High", "Low", "Close", "Volume"], None),           # no open column
        (14, 1, "EEE", ["Date", "Open", "High", "Low", "Close", "Close"], None),    # repeated name
    ], [
        (10, 0, ["2025-03-07", "1", "2", "0.5", "1.5"]),
        (10, 1, [None, "1", "2", "0.5", "1.5"]),
        (11, 0, ["2025-03-08 00:00:00+00:00", "abc", "NaN", "", "1.5e-7", None, None]),
        (12, 0, ["2025-03-08", "1", "1", "1", "1", "1", "1"]),
        (12, 1, ["not-a-date", "1", "1", "1", "1", "1", "1"]),
        (13, 0, ["2025-03-08", "1", "1", "1", "1"]),
        (14, 0, ["2025-03-08", "1", "1", "1", "1", "2"]),
    ])
    bars = {r.symbol: r for r in vd.extract_vendor_bars(runs, files, rows).collect()}
    assert set(bars) == {"AAA", "BBB"}
    a, b = bars["AAA"], bars["BBB"]
    assert (a.price_date, a.close, a.adj_close, a.volume) == (dt.date(2025, 3, 7), D("1.5"), D("1.5"), D("0"))
    assert (b.open, b.high, b.low, b.close, b.adj_close, b.volume) == (None, None, None, D("0.00000015"), None, None)
    assert b.ingested_at == FETCHED
    audit = {r.file_id: (r.status, r.fail_reason, r.rows_in, r.rows_kept)
             for r in vd.vendor_landing_audit(files, rows).collect()}
    assert audit == {10: ("ok", None, 2, 1), 11: ("ok", None, 1, 1), 12: ("failed", "bad_date", 2, 0),
                     13: ("failed", "missing_column", 1, 0), 14: ("failed", "repeated_name", 1, 0)}
    skipped = {(r.symbol, r.reason) for r in vd.skipped_symbol_report(runs, files, rows).collect()}
    assert skipped == {("CCC", "failed"), ("DDD", "failed"), ("EEE", "failed")}


def test_only_the_highest_attempt_counts_and_missing_files_are_reported(spark):
    runs = runs_df(spark, [run(1, "AAA", attempt=1), run(2, "AAA,ZZZ", attempt=2)])
    files, rows = vendor(spark, [(10, 1, "AAA", FLAT, None), (20, 2, "AAA", FLAT, None)],
                         [(10, 0, ["2025-03-07", "1", "1", "1", "1", "1", "1"]),
                          (20, 0, ["2025-03-07", "2", "2", "2", "2", "2", "2"])])
    bars = vd.extract_vendor_bars(runs, files, rows).collect()
    assert [(r.run_id, r.close) for r in bars] == [(2, D("2"))]
    assert {(r.symbol, r.reason) for r in vd.skipped_symbol_report(runs, files, rows).collect()} == {("ZZZ", "no_file")}
    audit = vd.run_attempt_audit(runs, files, rows).collect()[0]
    assert (audit.attempts, audit.counted_run_id, audit.requested, audit.files, audit.delivered) == (2, 2, 2, 1, 1)


def test_two_level_files_take_their_own_group(spark):
    runs = runs_df(spark, [run(1, "AAA")])
    header = ["Date", "Close", "Open", "High", "Low", "Close", "Open", "High", "Low"]
    group = ["", "AAA", "AAA", "AAA", "AAA", "BBB", "BBB", "BBB", "BBB"]
    files, rows = vendor(spark, [(10, 1, "AAA", header, group)],
                         [(10, 0, ["2025-03-07", "1", "2", "3", "4", "5", "6", "7", "8"])])
    bar = vd.extract_vendor_bars(runs, files, rows).collect()[0]
    assert (bar.close, bar.open, bar.high, bar.low) == (D("1"), D("2"), D("3"), D("4"))
    flat = {r.group_symbol: r for r in vd.flatten_vendor_columns(files, rows).collect()}
    assert (flat["BBB"].date_text, flat["BBB"].close, flat["BBB"].open, flat["BBB"].volume) == ("2025-03-07", "5", "6", None)


def test_scan_keeps_requested_symbols_inside_the_lookback_window(spark):
    runs = runs_df(spark, [run(1, "AAA", lookback=3)])
    files, rows = vendor(spark, [(10, 1, "AAA", FLAT, None)],
                         [(10, i, [f"2025-03-{d:02d}", "1", "1", "1", "1", "1", "1"]) for i, d in enumerate(range(5, 12))])
    dates = sorted(r.price_date.day for r in vd.scan_price_history(runs, files, rows).collect())
    assert dates == [7, 8, 9]


def loads_df(spark, rows):
    return spark.createDataFrame(
        [(f, dt.date(2025, 3, int(f[-6:-4])), *cells) for f, *cells in rows], PRICE_LOADS)


def test_batch_rows_are_typed_and_files_judged(spark):
    loads = loads_df(spark, [
        ("d/bars_20250310.csv", "AAA", "2025-03-07", "1", "2", "0.5", "abc", None, "5", "2025-03-10 01:15:00.123456+00:00"),
        ("d/bars_20250311.csv", "AAA", "2025/03/08", "1", "1", "1", "1", "1", "1", "2025-03-11 01:15:00"),
        ("d/bars_20250312.csv", "AAA", "2025-03-08", "1", "1", "1", "1", "1", "1", None),
        ("d/bars_20250312.csv", "AAA", "2025-03-08", "2", "2", "2", "2", "2", "2", None),
        ("d/bars_20250313.csv", " ", "2025-03-08", "1", "1", "1", "1", "1", "1", None),
    ])
    parsed = ld.parse_price_loads(loads).orderBy("batch_file").collect()
    first = parsed[0]
    assert (first.close, first.adj_close, first.volume) == (None, None, D("5"))
    assert first.ingested_at == dt.datetime(2025, 3, 10, 1, 15, 0, 123456)
    assert [r.accepted for r in parsed] == [True, False, False, False, False]
    reasons = {r.batch_file: r.reason for r in ld.file_verdicts(ld.type_load_rows(loads)).collect()}
    assert reasons == {"d/bars_20250310.csv": None, "d/bars_20250311.csv": "bad_date",
                       "d/bars_20250312.csv": "repeated_key", "d/bars_20250313.csv": "null_key"}


def test_batch_csv_round_trip_is_exact(spark, scratch):
    runs = runs_df(spark, [run(1, "AAA", desk="desk-a"), run(2, "BBB", desk="desk-b")])
    stamp = dt.datetime(2025, 3, 10, 1, 15, 0, 1)
    batches = spark.createDataFrame(
        [(1, "AAA", dt.date(2025, 3, 7), D("0.00000015"), D("90000.12345678"), None, D("1"), D("1"), D("0"), stamp)],
        "run_id bigint, symbol string, price_date date, open decimal(38,8), high decimal(38,8), low decimal(38,8), "
        "close decimal(38,8), adj_close decimal(38,8), volume decimal(38,8), ingested_at timestamp_ntz")
    names = write_run_batches(runs, batches, scratch)
    assert sorted(names) == ["desk-a/bars_20250310.csv", "desk-b/bars_20250310.csv"]
    names = write_run_batches(runs, batches, scratch)  # a rerun replaces the files
    assert os.path.isfile(f"{scratch}/desk-a/bars_20250310.csv")
    with open(f"{scratch}/desk-b/bars_20250310.csv") as empty_batch:
        assert empty_batch.read() == "SYMBOL,PRICE_DATE,OPEN,HIGH,LOW,CLOSE,ADJ_CLOSE,VOLUME,INGESTED_AT\n"
    back = type_batch(read_batch_csv(spark, scratch, names)).collect()
    assert len(back) == 1
    row = back[0]
    assert (row.batch_file, row.open, row.high, row.low, row.ingested_at) == (
        "desk-a/bars_20250310.csv", D("0.00000015"), D("90000.12345678"), None, stamp)
    empty = read_batch_csv(spark, scratch, ["desk-b/bars_20250310.csv", "missing/bars_20250101.csv"])
    assert empty.count() == 0 and len(empty.columns) == 11


def test_batch_csv_is_read_by_header_name(spark, scratch):
    os.mkdir(f"{scratch}/d")
    with open(f"{scratch}/d/bars_20250310.csv", "w") as out:
        out.write("CLOSE,Symbol, price date ,EXTRA\n9,AAA,2025-03-07,x\n")
    row = type_batch(read_batch_csv(spark, scratch, ["d/bars_20250310.csv"])).collect()[0]
    assert (row.symbol, row.price_date, row.close, row.open) == ("AAA", dt.date(2025, 3, 7), D("9"), None)


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    from candlewick.functions.parsing import parse_iso_date

    df = spark.createDataFrame([("2025-01-02",), ("2025-01-02\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_date("t")).collect()] == [False, True]


def test_attempts_count_what_the_last_one_delivered(spark):
    runs = runs_df(spark, [run(1, "AAA", attempt=1), run(2, "aaa, BBB,,aaa", attempt=2), run(3, None, desk="desk-b")])
    bars = [(10, 0, ["2025-03-07", "1", "1", "1", "1", "1", "1"]), (11, 0, ["not-a-date", "1", "1", "1", "1", "1", "1"]),
            (12, 0, ["2025-03-07", "1", "1", "1", "1", "1", "1"]), (9, 0, ["2025-03-07", "1", "1", "1", "1", "1", "1"])]
    files, rows = vendor(spark, [(9, 1, "AAA", FLAT, None), (10, 2, "AAA", FLAT, None), (11, 2, "BBB", FLAT, None),
                                 (12, 2, "AAA", FLAT, None)], bars)
    got = {r.desk: tuple(r)[2:] for r in vd.run_attempt_audit(runs, files, rows).collect()}
    assert got == {"desk-a": (2, 2, 3, 3, 1), "desk-b": (1, 3, 0, 0, 0)}


def test_load_audit_counts_a_key_as_inserted_once(spark):
    # Made-up batch files; the second repeats a key of the first, the third has no date in a row.
    def row(file, day, symbol, price_date="2025-03-07"):
        return (file, dt.date(2025, 3, day), symbol, price_date, None, None, None, "1", None, None, None)

    loads = spark.createDataFrame([row("a.csv", 10, "OLD"), row("a.csv", 10, "NEW"), row("b.csv", 11, "NEW"),
                                   row("b.csv", 11, "NEWER"), row("c.csv", 12, "X"), row("c.csv", 12, "Y", None)], PRICE_LOADS)
    raw = spark.createDataFrame([("OLD", dt.date(2025, 3, 7), *[None] * 7)] * 2, RAW_PRICES)
    audit = ld.load_audit(raw, loads)
    assert {r.batch_file: tuple(r)[2:] for r in audit.collect()} == {
        "a.csv": (2, True, None, 1, 1), "b.csv": (2, True, None, 1, 1), "c.csv": (2, False, "null_key", 0, 0)}
