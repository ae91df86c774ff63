"""Queries with other values than the defaults of their parameters, and the shared view."""

from __future__ import annotations

import datetime as dt

from candlewick.operators import indicators as ind
from candlewick.operators import loads as ld
from candlewick.plans import loads, prices, sessions
from candlewick.sources.tables import read_table


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_other_sessions_see_a_load_through_the_shared_view(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw, landed = read_table(spark, tables, "stored_prices"), read_table(spark, tables, "price_loads")
    seen = loads.live_staging_view(spark, tables)
    expected = ind.staged_prices(ld.replay_price_loads(raw, landed))
    assert seen.dtypes == expected.dtypes
    assert rows_of(seen) == rows_of(expected)


def test_recent_count_of_another_window(spark, data_root):
    tables = f"{data_root}/sf0.001"
    row = prices.recent_price_count(spark, tables, as_of="2026-06-30", days=10).first()
    dates = [r.price_date for r in read_table(spark, tables, "stored_prices").select("price_date").collect()]
    assert tuple(row) == (dt.date(2026, 6, 30), dt.date(2026, 6, 20), sum(d >= dt.date(2026, 6, 20) for d in dates))


def test_top_three_sessions(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert [tuple(r) for r in sessions.busiest_sessions(spark, tables, k=3).collect()] == [
        tuple(r) for r in sessions.busiest_sessions(spark, tables).orderBy("rank").head(3)]


def test_loading_an_earlier_day(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw, landed = read_table(spark, tables, "stored_prices"), read_table(spark, tables, "price_loads")
    day = min(r.batch_date for r in landed.select("batch_date").collect())
    assert rows_of(loads.load_price_batch(spark, tables, batch_date=str(day))) == rows_of(
        ld.load_price_batch(raw, landed, batch_date=day))
