"""Session summary, its reports and the duplicate gate."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.operators import quality as q
from candlewick.operators import sessions as ses
from candlewick.schemas import SESSION_CHANNELS, SESSION_STAMPS


def at(h, m=0):
    return dt.datetime(2026, 10, 1, h, m)


@pytest.fixture()
def tables(spark):
    channels = spark.createDataFrame([
        (1, "s1", "web"), (1, "s1", "web"), (2, "s2", "app"), (3, "s3", "web"),
        (5, "s5", "web"), (5, "s5", "ads"), (6, None, "web"),
    ], SESSION_CHANNELS)
    stamps = spark.createDataFrame([
        ("s1", at(10)), ("s1", at(10)), ("s1", at(10, 5)), ("s2", None), ("s2", None), ("s2", at(11)),
        ("s4", at(12)), ("s5", at(13)), ("s5", at(13, 1)), (None, at(14)),
    ], SESSION_STAMPS)
    return channels, stamps


def test_summary(spark, tables):
    got = sorted(tuple(r) for r in ses.session_summary(*tables).collect())
    assert got == [(1, "s1", "web", at(10), at(10, 5), 2), (2, "s2", "app", at(11), at(11), 2),
                   (5, "s5", "ads", at(13), at(13, 1), 2)]


def test_dedup_report_and_conflicts(spark, tables):
    report = {r.sessionId: (r.joined_rows, r.kept_rows, r.removed_rows)
              for r in ses.duplicate_event_report(*tables).collect()}
    assert report == {"s1": (6, 2, 4), "s2": (3, 2, 1), "s5": (4, 2, 2)}
    conflicts = {r.sessionId: r.pairs for r in ses.session_channel_conflicts(tables[0]).collect()}
    assert conflicts == {"s5": 2}


def test_unmatched_sessions(spark, tables):
    got = sorted((r.side, r.sessionId or "", r.rows) for r in ses.unmatched_sessions(*tables).collect())
    assert got == [("no_channel", "s4", 1), ("no_stamps", "s3", 1), ("null_in_channels", "", 1), ("null_in_stamps", "", 1)]


def test_gate_raises_on_repeated_ids(spark):
    ids = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "sessionId bigint")
    with pytest.raises(q.CheckFailed, match="2"):
        q.require_unique(ids, "sessionId")
    assert q.require_unique(spark.createDataFrame([], "sessionId bigint"), "sessionId").collect()[0].passed


def test_rollups(spark, tables):
    summary = ses.session_summary(*tables)
    stats = {r.channel: (r.sessions, r.users, r.events, r.avg_duration_s)
             for r in ses.channel_session_stats(summary).collect()}
    assert stats == {"web": (1, 1, 2, 300.0), "app": (1, 1, 2, 0.0), "ads": (1, 1, 2, 60.0)}
    top = ses.busiest_sessions(summary, k=2).collect()
    assert [(r.rank, r.sessionId) for r in top] == [(1, "s1"), (2, "s2")]


def test_approximate_reports_stay_within_their_bounds(spark, data_root):
    from candlewick.sources.tables import read_table
    tables_dir = f"{data_root}/sf0.01"
    summary = ses.session_summary(read_table(spark, tables_dir, "session_channels"),
                                  read_table(spark, tables_dir, "session_stamps")).cache()
    exact = {r.channel: r.users for r in ses.channel_session_stats(summary).collect()}
    for r in ses.approx_distinct_users_per_channel(summary).collect():
        assert abs(r.users_estimate - exact[r.channel]) <= 0.05 * exact[r.channel]
    durations = {}
    for r in summary.where("session_start IS NOT NULL").collect():
        durations.setdefault(r.channel, []).append((r.session_end - r.session_start).total_seconds())
    for r in ses.approx_session_duration_quantiles(summary).collect():
        values = sorted(durations[r.channel])
        for quant, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            need = quant * len(values)
            exact_q = next(v for i, v in enumerate(values) if i + 1 >= need)
            assert abs(got - exact_q) <= max(0.05 * abs(exact_q), 1.0)
    summary.unpersist()


def test_unmatched_ids_are_counted_per_table(tables):
    got = sorted(tuple(r) for r in ses.unmatched_sessions(*tables).collect() if r.sessionId)
    assert got == [("no_channel", "s4", 1), ("no_stamps", "s3", 1)]
    assert sorted((r.side, r.rows) for r in ses.unmatched_sessions(*tables).where("sessionId is null").collect()) == [
        ("null_in_channels", 1), ("null_in_stamps", 1)]


def test_rolling_active_users_match_a_plain_count(spark):
    days = {1: [0, 3, 3, 40], 2: [6, 7, 36], 3: [29], None: [50]}
    channels = spark.createDataFrame([(user, f"s{user}", "web") for user in days], SESSION_CHANNELS)
    stamps = spark.createDataFrame([(f"s{user}", at(5) + dt.timedelta(days=n)) for user, seen in days.items() for n in seen]
                                   + [("s1", None)], SESSION_STAMPS)
    del days[None]
    expected = {tuple([at(5).date() + dt.timedelta(days=n)] + [sum(any(n - width < m <= n for m in seen) for seen in days.values())
                                                             for width in (1, 7, 30)])
                for n in {m for seen in days.values() for m in seen}}
    assert {tuple(row) for row in ses.rolling_active_users(channels, stamps).collect()} == expected
