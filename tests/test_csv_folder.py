"""Folders of landed CSV files: exact round trip, columns by name, and repeated loads."""

from __future__ import annotations

import os

from candlewick.plans import jobs
from candlewick.sources.csv_files import quoted, read_csv_folder, write_csv_files
from candlewick.sources.tables import TableStore
from helpers import D, as_multiset, day
from pyspark.sql import functions as F


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)


def test_files_keep_text_exactly(spark, scratch):
    cells = [' a "b", c ', "two\nlines", "\\", None]  # made-up odd symbols
    rows = spark.createDataFrame([("d e/bars_20250301.csv", c) for c in cells], "file string, symbol string")
    headers = spark.createDataFrame([("d e/bars_20250301.csv", "SYMBOL,X"), ("bars_20250302.csv", "SYMBOL")], "file string, line string")
    lines = rows.select("file", F.concat(quoted(F.col("symbol")), F.lit(",1")).alias("line"))
    for _ in range(2):  # a rerun replaces the files
        assert write_csv_files(headers, lines, scratch) == ["bars_20250302.csv", "d e/bars_20250301.csv"]
    assert os.path.isfile(f"{scratch}/bars_20250302.csv")
    got = read_csv_folder(spark, scratch).collect()
    assert sorted(r.symbol or "" for r in got) == sorted(c or "" for c in cells)
    assert {(r.batch_file, r.batch_date, r.close) for r in got} == {("d e/bars_20250301.csv", day(1), None)}


def test_folder_loads_once_and_replaced_files_again(spark, scratch):
    folder, store = f"{scratch}/in", TableStore(spark, f"{scratch}/store")
    os.makedirs(folder)
    assert jobs.load_csv_folder(spark, folder, store).count() == 0
    write(folder, "x/bars_20250301.csv", "extra, Close ,PRICE_DATE,symbol\n9,1,2025-03-01,A\n9,2,2025-03-02,A\n")
    write(folder, "x/bars_20250302.csv", "symbol,price_date,close\nA,2025-03-02,3\n")
    write(folder, "x/bars_20250303.csv", "symbol,close\nA,4\n")  # rejected: no dates

    def load():
        raw = jobs.load_csv_folder(spark, folder, store)
        return as_multiset(raw.collect(), ["symbol", "price_date", "close"])

    def expected(first, second):
        rows = [{"s": "A", "d": day(1), "c": D(first)}, {"s": "A", "d": day(2), "c": D(second)}]
        return as_multiset(rows, ["s", "d", "c"])

    assert load() == expected("1", "3")
    assert load() == expected("1", "3")
    write(folder, "x/bars_20250301.csv", "symbol,price_date,close\nA,2025-03-01,7\n")
    assert load() == expected("7", "3")
