"""Data-quality operators: NULL and uniqueness tests, verdicts, profiles, counts and
the gate that fails a job.  Every check is one aggregate, so a test costs one
scan and returns one small result to the driver."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.keys import history_key

log = logging.getLogger("candlewick.quality")


class CheckFailed(RuntimeError):
    """Raised by a gate when its check finds failures."""


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Failing rows of a not-NULL test."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str | None = None, expr=None) -> DataFrame:
    """Failing rows of a uniqueness test: repeated non-NULL values with their counts."""
    value = expr if expr is not None else F.col(column)
    return (df.select(value.alias("unique_field")).where(F.col("unique_field").isNotNull())
            .groupBy("unique_field").agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def verdict(failing_rows: DataFrame) -> DataFrame:
    """Reduce failing rows to (failures, should_warn, should_error)."""
    return failing_rows.agg(F.count(F.lit(1)).alias("failures")).select(
        "failures", (F.col("failures") != 0).alias("should_warn"),
        (F.col("failures") != 0).alias("should_error"))


def null_checks(models: dict[str, DataFrame], columns=("symbol", "price_date")) -> DataFrame:
    """Not-NULL tests of several columns of several models, one aggregate per
    model, as (model, column_name, failures, should_warn, should_error)."""
    parts = []
    for model, df in models.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(counts.selectExpr(f"'{model}' AS model", f"stack({len(columns)}, {stack}) AS (column_name, failures)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") != 0).alias("should_warn"),
                      (F.col("failures") != 0).alias("should_error"))


def duplicate_key_count(df: DataFrame, keys: list) -> DataFrame:
    """One row: how many key values occur in more than one row (keys, not surplus
    rows).  NULL key parts still form a group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("dup_keys")))


def staged_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Verdict on whether upper-casing symbols folds raw rows onto one staged key."""
    dups = duplicate_key_count(raw, [F.upper("symbol").alias("symbol"), F.col("price_date")])
    return dups.select(F.col("dup_keys").alias("failures"),
                       (F.col("dup_keys") != 0).alias("should_warn"),
                       (F.col("dup_keys") != 0).alias("should_error"))


def price_key_duplicates(raw: DataFrame) -> DataFrame:
    """Uniqueness test of the raw table's text history key (symbol then ISO date)."""
    return unique_failures(raw, expr=history_key("symbol", "price_date"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column and the total row count, in one pass, one row per
    column in table order."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows)", "__total AS total_rows") \
        .select("column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


def recent_count(df: DataFrame, as_of: _dt.date | str | None = None, days: int = 365,
                 date_col: str = "price_date") -> DataFrame:
    """Rows with ``date_col`` on or after ``as_of - days``, with no upper bound.
    ``as_of`` defaults to the day after the latest date in ``df``."""
    if as_of is None:
        as_of_col = F.date_add(df.select(F.max(date_col)).scalar(), 1)
    else:
        as_of_col = F.lit(as_of).cast("date")
    start = F.date_sub(as_of_col, days)
    return df.agg(F.count_if(F.col(date_col) >= start).alias("recent_rows")).select(
        as_of_col.alias("as_of"), start.alias("window_start"), F.col("recent_rows").cast("long"))


def ohlc_consistency_check(raw: DataFrame) -> DataFrame:
    """Raw bars that break open/high/low/close invariants, one row per bar and
    problem: the high below the low, the open or close outside [low, high], a
    negative price or a negative volume.  NULL values are not judged."""
    c = F.col
    checks = {
        "high_below_low": c("high") < c("low"),
        "open_outside_range": (c("open") < c("low")) | (c("open") > c("high")),
        "close_outside_range": (c("close") < c("low")) | (c("close") > c("high")),
        "negative_price": (c("open") < 0) | (c("high") < 0) | (c("low") < 0) | (c("close") < 0) | (c("adj_close") < 0),
        "negative_volume": c("volume") < 0,
    }
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return (raw.select("symbol", "price_date", "open", "high", "low", "close", "volume", flagged.alias("_p"))
            .where(F.size("_p") > 0)
            .select("symbol", "price_date", "open", "high", "low", "close", "volume", F.explode("_p").alias("problem")))


def log_counts(counts: DataFrame, label: str) -> list:
    """Log a small result (a few rows) and return its rows; never raises on the
    values themselves."""
    rows = counts.collect()
    for row in rows:
        log.info("[DQ] %s: %s", label, row.asDict())
    return rows


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Gate: count key values that occur in more than one row (NULL forms one group),
    and raise ``CheckFailed`` naming the count when it is not zero.  Returns the
    one-row result (dup_sessions, passed) when the gate passes."""
    result = duplicate_key_count(df, [key]).select(
        F.col("dup_keys").alias("dup_sessions"), (F.col("dup_keys") == 0).alias("passed"))
    row = result.collect()[0]
    if not row["passed"]:
        raise CheckFailed(f"{row['dup_sessions']} values of {key} occur more than once")
    return df.sparkSession.createDataFrame([row], result.schema)
