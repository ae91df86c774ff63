"""Entry points over a folder of input tables: the session analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import quality as q
from candlewick.operators import sessions as ses
from candlewick.plans import jobs
from candlewick.session import fresh_work_dir
from candlewick.sources.tables import TableStore, read_table


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "session_channels"), read_table(spark, tables_dir, "session_stamps")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.session_summary(*_raw(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily session job (replace, count, report conflicts, gate) and return
    the written summary."""
    store = TableStore(spark, fresh_work_dir(spark, "analytics"))
    return jobs.session_job(*_raw(spark, tables_dir), store)


def session_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.session_event_dedup(*_raw(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.duplicate_event_report(*_raw(spark, tables_dir))


def session_channel_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.session_channel_conflicts(read_table(spark, tables_dir, "session_channels"))


def duplicate_session_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate over the summary: raises when a sessionId repeats, else one passing row."""
    return q.require_unique(_summary(spark, tables_dir), "sessionId")


def raw_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = ses.raw_session_counts(*_raw(spark, tables_dir))
    rows = q.log_counts(counts, "raw session table rows")
    return spark.createDataFrame(rows, counts.schema)


def unmatched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.unmatched_sessions(*_raw(spark, tables_dir))


def channel_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.channel_session_stats(_summary(spark, tables_dir))


def user_session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.user_session_rollup(_summary(spark, tables_dir))


def daily_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.daily_session_counts(_summary(spark, tables_dir))


def busiest_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ses.busiest_sessions(_summary(spark, tables_dir), k)


def approx_distinct_users_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.approx_distinct_users_per_channel(_summary(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.approx_session_duration_quantiles(_summary(spark, tables_dir))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.user_retention_cohorts(_summary(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of every day."""
    return ses.rolling_active_users(*_raw(spark, tables_dir))
