"""Session analytics: channel rows joined to event stamps, repeated events removed,
rolled up per session, plus the reports built on that summary.

Plan shape.  Joining first and de-duplicating afterwards (the literal reading)
ships every stamp through a join on the session id, and a hot id such as the
all-zero client id lands in one task, multiplied by its channel rows.  The
de-duplicated row kept for a (session, ts) group is the joined row with the
smallest userId, then channel, NULLs last -- which depends only on the
session's channel rows.  So each side is reduced to one row per session first:

* channels: ``min`` over (userId, channel) with NULL flags, a partial aggregate;
* stamps: distinct (session, ts) pairs, then min/max/count per session, both
  partial aggregates, so a hot session is combined map-side before any shuffle;

and only then the two per-session tables are joined one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import seconds_between

SUMMARY_COLUMNS = ["userId", "sessionId", "channel", "session_start", "session_end", "event_count"]


def channel_winner(channels: DataFrame) -> DataFrame:
    """One channel row per non-NULL sessionId: the smallest userId, then the
    smallest channel (binary), NULLs last in both."""
    ranked = F.min(F.struct(
        F.col("userId").isNull().alias("u_null"), F.col("userId").alias("userId"),
        F.col("channel").isNull().alias("c_null"), F.col("channel").alias("channel")))
    return (channels.where(F.col("sessionId").isNotNull())
            .groupBy("sessionId").agg(ranked.alias("_w"))
            .select(F.col("_w.userId").alias("userId"), "sessionId", F.col("_w.channel").alias("channel")))


def distinct_events(stamps: DataFrame) -> DataFrame:
    """Distinct (sessionId, ts) pairs of non-NULL sessions; a NULL ts is one pair."""
    return stamps.where(F.col("sessionId").isNotNull()).select("sessionId", "ts").distinct()


def events_per_session(stamps: DataFrame) -> DataFrame:
    """Per non-NULL sessionId: first and last stamp (NULLs ignored) and the number
    of distinct stamps, a NULL stamp counting once."""
    return distinct_events(stamps).groupBy("sessionId").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"))


def session_summary(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """One row per session present in both tables: the winning user and channel,
    first and last event time and the number of distinct events."""
    return (events_per_session(stamps).join(channel_winner(channels), "sessionId")
            .select(*SUMMARY_COLUMNS))


def session_event_dedup(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Joined events with repeated (sessionId, ts) pairs removed: one row per pair,
    carrying the winning channel row."""
    return (distinct_events(stamps).join(channel_winner(channels), "sessionId")
            .select("userId", "sessionId", "channel", "ts"))


def duplicate_event_report(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per session: joined rows (stamps x channel rows), rows kept after
    de-duplication and rows removed; sessions with nothing removed are left out."""
    per_stamps = (stamps.where(F.col("sessionId").isNotNull())
                  .groupBy("sessionId", "ts").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("sessionId").agg(F.sum("_n").alias("stamp_rows"),
                                            F.count(F.lit(1)).alias("kept_rows")))
    per_channels = (channels.where(F.col("sessionId").isNotNull())
                    .groupBy("sessionId").agg(F.count(F.lit(1)).alias("channel_rows")))
    joined = per_stamps.join(per_channels, "sessionId")
    out = joined.select("sessionId", (F.col("stamp_rows") * F.col("channel_rows")).cast("long").alias("joined_rows"),
                        F.col("kept_rows").cast("long"))
    return (out.withColumn("removed_rows", F.col("joined_rows") - F.col("kept_rows"))
            .where(F.col("removed_rows") > 0))


def session_channel_conflicts(channels: DataFrame) -> DataFrame:
    """Sessions (NULL forming one group) whose distinct channel rows name more than
    one (userId, channel) pair.  Channel text is compared as given."""
    return (channels.select("userId", "sessionId", "channel").distinct()
            .groupBy("sessionId").agg(F.count(F.lit(1)).alias("pairs"))
            .where(F.col("pairs") > 1))


def unmatched_sessions(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Session ids that the inner join drops: non-NULL ids present in only one table
    with their row count there, plus one row per table holding NULL ids."""
    ids = channels.select("sessionId", F.lit(True).alias("_channel")).unionByName(
        stamps.select("sessionId", F.lit(False).alias("_channel")))
    counts = ids.groupBy("sessionId").agg(F.count_if("_channel").alias("_channels"), F.count_if(~F.col("_channel")).alias("_stamps"))
    null = F.col("sessionId").isNull()

    def side(of_null: str, of_id: str, rows: str) -> Column:
        return F.struct(F.when(null, of_null).otherwise(of_id).alias("side"), F.col(rows).alias("rows"))

    sides = F.array(side("null_in_channels", "no_stamps", "_channels"), side("null_in_stamps", "no_channel", "_stamps"))
    return (counts.where(null | (F.col("_channels") == 0) | (F.col("_stamps") == 0))
            .select("sessionId", F.inline(F.filter(sides, lambda s: s["rows"] > 0))).select("side", "sessionId", "rows"))


def _duration_seconds() -> Column:
    return seconds_between("session_start", "session_end")


def channel_session_stats(summary: DataFrame) -> DataFrame:
    """Per channel as given (NULL forms a group): sessions, distinct non-NULL users,
    events and mean session length in seconds over sessions with a start."""
    return summary.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("userId").alias("users"),
        F.sum("event_count").cast("long").alias("events"),
        F.avg(F.when(F.col("session_start").isNotNull(), _duration_seconds())).alias("avg_duration_s"))


def user_session_rollup(summary: DataFrame) -> DataFrame:
    """Per user (NULL forms a group): sessions, events, distinct channels, first
    start and last end."""
    return summary.groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").cast("long").alias("events"),
        F.countDistinct("channel").alias("channels"),
        F.min("session_start").alias("first_start"),
        F.max("session_end").alias("last_end"))


def daily_session_counts(summary: DataFrame) -> DataFrame:
    """Sessions, distinct users and events per start day and channel."""
    return summary.withColumn("session_date", F.to_date("session_start")).groupBy("session_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("userId").alias("users"),
        F.sum("event_count").cast("long").alias("events"))


def busiest_sessions(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sessions with the most events (ties by sessionId).  ``orderBy``
    plus ``limit`` plans a per-partition top-k, so only ``k`` rows per task are
    shuffled; the rank is numbered over those ``k`` rows only."""
    top = summary.orderBy(F.desc("event_count"), F.asc("sessionId")).limit(k)
    w = Window.orderBy(F.desc("event_count"), F.asc("sessionId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sessionId", "userId", "channel",
                      "event_count", "session_start", "session_end")


def approx_distinct_users_per_channel(summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per channel: exact session count and a HyperLogLog++ estimate of distinct
    non-NULL users (relative standard deviation ``rsd``)."""
    return summary.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("userId", rsd).cast("double").alias("users_estimate"))


def approx_session_duration_quantiles(summary: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per channel: approximate 50th, 90th and 99th percentile session length in
    seconds (Greenwald-Khanna sketch; rank error at most 1/accuracy)."""
    timed = summary.where(F.col("session_start").isNotNull()).withColumn("_d", _duration_seconds())
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "channel", "sessions",
        F.col("_q")[0].cast("double").alias("p50_s"),
        F.col("_q")[1].cast("double").alias("p90_s"),
        F.col("_q")[2].cast("double").alias("p99_s"))


def raw_session_counts(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Row counts of the two raw session tables, repeats and NULLs included."""
    c = channels.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("session_channels").alias("table_name"), "row_count")
    s = stamps.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("session_stamps").alias("table_name"), "row_count")
    return c.unionByName(s)


def user_retention_cohorts(summary: DataFrame) -> DataFrame:
    """Of the users who first came in a week, how many started a session in it and in each
    later week.  Weeks start on Monday.

    A user's weeks are gathered in one set, which the calendar keeps small, so a user with
    very many sessions is combined before the shuffle.
    """
    week = F.trunc(F.col("session_start").cast("date"), "week")
    users = summary.where("userId is not null and session_start is not null").groupBy("userId").agg(
        F.collect_set(week).alias("weeks"))
    visits = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = visits.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def rolling_active_users(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per day with activity, the users active on it and within the 7 and 30 days that end with it.

    An active day makes its user count from that day until the window has passed or the user's
    next active day takes over.  So each active day of a user adds one change up and one down,
    and running sums over the days, which the calendar keeps few, give exact counts."""
    days = (stamps.where("sessionId is not null and ts is not null")
            .select("sessionId", F.col("ts").cast("date").alias("day")).distinct())
    active = (days.join(channel_winner(channels), "sessionId").where("userId is not null")
              .select("userId", "day").distinct())
    following = F.lead("day").over(Window.partitionBy("userId").orderBy("day"))
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(f"in_{n}") for n in (1, 7, 30)])]
    for width in (1, 7, 30):
        until = F.least(F.date_add("day", width), F.col("following"))  # least passes over a missing next day
        changes.append(F.struct(until.alias("day"), *[F.lit(-1 if n == width else 0).alias(f"in_{n}") for n in (1, 7, 30)]))
    per_day = (active.withColumn("following", following).select("day", F.explode(F.array(*changes)).alias("change"))
               .groupBy("change.day").agg(*[F.sum(f"change.in_{n}").alias(f"in_{n}") for n in (1, 7, 30)],
                                          F.max(F.col("change.day") == F.col("day")).alias("has_activity")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.select("day", "has_activity", *[F.sum(f"in_{n}").over(so_far).alias(f"active_{n}d") for n in (1, 7, 30)])
            .where("has_activity").drop("has_activity"))
