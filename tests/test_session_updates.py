"""The session summary kept up to date from deliveries of stamps."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlewick.operators import sessions as ses
from candlewick.plans import session_updates as up
from candlewick.schemas import SESSION_CHANNELS, SESSION_STAMPS
from candlewick.sources.tables import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.select(*ses.SUMMARY_COLUMNS).collect()), key=repr)


def at(day, hour):
    return dt.datetime(2026, 1, 30, hour) + dt.timedelta(days=day)


def test_deliveries_in_any_order_give_the_summary_of_all_stamps(spark, scratch):
    pick = random.Random(5)
    stamps = [(f"s{pick.randrange(12)}", at(pick.randrange(5), pick.randrange(24))) for _ in range(150)]
    stamps += [("s1", None), ("s1", None), ("s2", None), (None, at(0, 1))]
    channels = spark.createDataFrame([(n % 4, f"s{n}", "web") for n in range(10)] + [(9, "s3", "app"), (1, None, "web")],
                                     SESSION_CHANNELS)
    store = TableStore(spark, f"{scratch}/any-order")
    seen = []
    for low, high in [(0, 60), (40, 90), (80, 154), (80, 154), (0, 0)]:  # overlapping, repeated and empty deliveries
        delivery = stamps[low:high]
        seen += delivery
        got = up.update_session_summary(spark.createDataFrame(delivery, SESSION_STAMPS), channels, store)
        assert rows(got) == rows(ses.session_summary(channels, spark.createDataFrame(seen, SESSION_STAMPS)))


def test_a_day_leaves_other_days_and_months_alone(spark, scratch):
    channels = spark.createDataFrame([(1, "old", "web"), (2, "new", "web")], SESSION_CHANNELS)
    store = TableStore(spark, f"{scratch}/parts")
    up.update_session_summary(spark.createDataFrame([("old", at(0, 1)), ("new", at(2, 1))], SESSION_STAMPS), channels, store)
    before = {t: store.parts(t) for t in (up.EVENTS_TABLE, up.DAYS_TABLE, up.SUMMARY_TABLE)}
    up.update_session_summary(spark.createDataFrame([("new", at(3, 1))], SESSION_STAMPS), channels, store)
    after = {t: store.parts(t) for t in before}
    assert after[up.EVENTS_TABLE]["2026-01-30"] == before[up.EVENTS_TABLE]["2026-01-30"]
    assert after[up.EVENTS_TABLE]["2026-02-01"] == before[up.EVENTS_TABLE]["2026-02-01"]
    for table in (up.DAYS_TABLE, up.SUMMARY_TABLE):
        assert after[table]["2026-01"] == before[table]["2026-01"]
        assert after[table]["2026-02"] != before[table]["2026-02"]


def test_late_channel_rows_bring_their_sessions_in(spark, scratch):
    early = spark.createDataFrame([(1, "a", "web")], SESSION_CHANNELS)
    late = spark.createDataFrame([(2, "b", "app")], SESSION_CHANNELS)
    store = TableStore(spark, f"{scratch}/late")
    up.update_session_summary(spark.createDataFrame([("a", at(0, 1)), ("b", at(0, 2))], SESSION_STAMPS), early, store)
    got = up.update_session_summary(spark.createDataFrame([], SESSION_STAMPS), early.union(late), store, new_channels=late)
    assert rows(got) == [(1, "a", "web", at(0, 1), at(0, 1), 1), (2, "b", "app", at(0, 2), at(0, 2), 1)]


def test_an_update_that_broke_off_can_run_again(spark, scratch, monkeypatch):
    channels = spark.createDataFrame([(1, "a", "web")], SESSION_CHANNELS)
    store = TableStore(spark, f"{scratch}/broken")
    old = up.update_session_summary(spark.createDataFrame([("a", at(0, 1))], SESSION_STAMPS), channels, store)
    expected = rows(old)
    delivery = spark.createDataFrame([("a", at(1, 1)), ("a", at(0, 1))], SESSION_STAMPS)

    def broken(*_):
        raise OSError("no space left")  # made up for the test

    with monkeypatch.context() as patch:
        patch.setattr(up, "replace_sessions", broken)
        with pytest.raises(OSError):
            up.update_session_summary(delivery, channels, store)
    assert rows(store.read(up.SUMMARY_TABLE)) == expected
    assert rows(up.update_session_summary(delivery, channels, store)) == [(1, "a", "web", at(0, 1), at(1, 1), 2)]
