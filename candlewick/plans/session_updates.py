"""Daily updates of the stored session summary from newly delivered event stamps.

Two tables beside the summary make it unnecessary to read old stamps again:

* ``session_events`` holds the distinct (sessionId, ts) pairs, one part per day.  A stamp that
  is delivered again is found in its own day's part.
* ``session_days`` holds each session's first and last stamp and number of stamps per day, in
  parts of a month.  A session that runs across midnight is summed up from its days.

Every table is derived from the one before it, never by adding to its old figures.  So an
update that broke off is simply run again, and a delivery counts once however often it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators import sessions as ses
from candlewick.plans.jobs import SUMMARY_TABLE, checkpointed
from candlewick.sources.tables import WHOLE, TableStore

EVENTS_TABLE = "session_events"
DAYS_TABLE = "session_days"


def _day(ts: str) -> Column:
    """Calendar day of a stamp as text, ``none`` for a missing one."""
    return F.coalesce(F.col(ts).cast("date").cast("string"), F.lit("none"))


def _month(day: Column) -> Column:
    return F.substring(day, 1, 7)


def _values(rows: DataFrame, value: Column) -> list[str]:
    """The distinct days or months of ``rows``; the calendar keeps them few."""
    return [row[0] for row in rows.select(value).distinct().collect()]


def replace_sessions(store: TableStore, table: str, sessions: DataFrame, rows: DataFrame) -> None:
    """Replace what a stored summary says about ``sessions`` by ``rows``.

    The summary is kept by the month in which a session started, and only months that hold
    one of the sessions, before or after, are written."""
    month = _month(_day("session_start"))
    rows = rows.select(*ses.SUMMARY_COLUMNS)
    if not store.exists(table):
        store.publish_parts(rows, table, month)
        return
    if WHOLE in store.parts(table):
        store.publish_parts(store.read(table), table, month)
    rows = checkpointed(rows)
    before = store.read(table).join(sessions, "sessionId", "left_semi").select(*ses.SUMMARY_COLUMNS)
    months = _values(before.unionByName(rows), month)
    if months:
        kept = store.read(table, months).join(sessions, "sessionId", "left_anti").select(*ses.SUMMARY_COLUMNS)
        store.publish_parts(kept.unionByName(rows), table, month, replace=months)


def update_session_summary(stamps: DataFrame, channels: DataFrame, store: TableStore,
                           new_channels: DataFrame | None = None) -> DataFrame:
    """Bring the stored summary up to date with a delivery of ``stamps``, and return it.

    ``channels`` holds all channel rows.  Those that arrived since the last update are also
    given as ``new_channels``, so that their sessions are summed up anew even without new
    stamps.  The first delivery builds the tables.  The result equals ``ses.session_summary``
    over all stamps ever delivered."""
    delivered = checkpointed(ses.distinct_events(stamps).withColumn("day", _day("ts")))
    days = _values(delivered, F.col("day"))
    events = delivered
    if store.exists(EVENTS_TABLE):
        events = store.read(EVENTS_TABLE, days).unionByName(delivered).distinct()
    # One file or a few per day, instead of one per day and task.
    store.publish_parts(events.hint("rebalance", "day"), EVENTS_TABLE, F.col("day"), replace=days)

    per_day = store.read(EVENTS_TABLE, days).groupBy("sessionId", "day").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"))
    months = sorted({day[:7] for day in days})
    if store.exists(DAYS_TABLE):
        per_day = store.read(DAYS_TABLE, months).where(~F.col("day").isin(days)).unionByName(per_day)
    store.publish_parts(per_day, DAYS_TABLE, _month(F.col("day")), replace=months)

    touched = delivered.select("sessionId")
    if new_channels is not None:
        touched = touched.unionByName(new_channels.select("sessionId"))
    touched = checkpointed(touched.distinct())
    totals = store.read(DAYS_TABLE).join(touched, "sessionId", "left_semi").groupBy("sessionId").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("event_count"))
    winners = ses.channel_winner(channels.join(touched, "sessionId", "left_semi"))
    replace_sessions(store, SUMMARY_TABLE, touched, totals.join(winners, "sessionId"))
    return store.read(SUMMARY_TABLE)
