"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def D(text: str | None) -> decimal.Decimal | None:
    return None if text is None else decimal.Decimal(text)


def day(n: int) -> dt.date:
    return dt.date(2025, 3, 1) + dt.timedelta(days=n - 1)


def stamp(hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 10, hour, minute, second, micro)


def normalized(value):
    if isinstance(value, decimal.Decimal):
        return ("D", value.normalize())
    if isinstance(value, float):
        return ("F", float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return tuple(normalized(v) for v in value)
    return value


def as_multiset(rows, columns):
    return sorted((tuple(normalized(r[c]) for c in columns) for r in rows), key=repr)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con
