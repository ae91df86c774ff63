"""Landed batch files: typing their text cells, deciding per file whether it may be
loaded, and applying accepted files to the raw bar table in order.

A file is rejected whole when any row has a NULL or blank symbol or date cell, a
date cell that does not parse, or when two rows share (symbol, price_date).  The
decision is one aggregate per file (partial aggregation, so a huge file is
combined map-side) joined back to the rows; the per-file table is tiny and is
broadcast by adaptive execution once its size has been measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_decimal, parse_iso_date, parse_load_stamp, strip_space
from candlewick.operators.merge import apply_batches, key_effects
from candlewick.schemas import BAR_COLUMNS, MEASURES

LOAD_ORDER = ["batch_date", "batch_file"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_space(c) == "")


def type_load_rows(loads: DataFrame) -> DataFrame:
    """Typed rows of landed batch files, with flags for the acceptance test."""
    return loads.select(
        "batch_file", "batch_date",
        F.col("symbol").alias("symbol"),
        parse_iso_date("price_date").alias("price_date"),
        *[parse_decimal(c).alias(c) for c in MEASURES],
        parse_load_stamp("ingested_at").alias("ingested_at"),
        (_blank("symbol") | _blank("price_date")).alias("_null_key"),
        (~_blank("price_date") & parse_iso_date("price_date").isNull()).alias("_bad_date"),
    )


def file_verdicts(typed: DataFrame) -> DataFrame:
    """Per batch file: rows, acceptance and the first rejection reason that applies
    ('null_key', 'bad_date', 'repeated_key')."""
    per_key = typed.groupBy("batch_file", "symbol", "price_date", "_null_key", "_bad_date").agg(
        F.min("batch_date").alias("batch_date"), F.count(F.lit(1)).alias("_n"))
    out = per_key.groupBy("batch_file").agg(
        F.min("batch_date").alias("batch_date"),
        F.sum("_n").alias("rows"),
        F.count_if("_null_key").alias("_null_keys"),
        F.count_if("_bad_date").alias("_bad_dates"),
        F.count_if(~F.col("_null_key") & (F.col("_n") > 1)).alias("_repeated"))
    reason = (F.when(F.col("_null_keys") > 0, F.lit("null_key"))
              .when(F.col("_bad_dates") > 0, F.lit("bad_date"))
              .when(F.col("_repeated") > 0, F.lit("repeated_key")))
    return out.select("batch_file", "batch_date", F.col("rows").cast("long"),
                      reason.isNull().alias("accepted"), reason.alias("reason"))


def parse_price_loads(loads: DataFrame) -> DataFrame:
    """Every landed row typed, with its file's acceptance flag."""
    typed = type_load_rows(loads)
    verdicts = file_verdicts(typed).select("batch_file", "accepted")
    return typed.join(verdicts, "batch_file").select("batch_file", "batch_date", *BAR_COLUMNS, "accepted")


def accepted_load_rows(loads: DataFrame) -> DataFrame:
    """Rows of accepted files with a sortable ``_order`` (batch_date, batch_file)."""
    parsed = parse_price_loads(loads)
    return (parsed.where("accepted")
            .withColumn("_order", F.struct(*[F.col(c) for c in LOAD_ORDER]))
            .select("batch_file", "batch_date", *BAR_COLUMNS, "_order"))


def replay_price_loads(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw table after applying every accepted file, oldest first, each as an
    unconditional upsert; rejected files change nothing."""
    return apply_batches(raw, accepted_load_rows(loads))


def load_price_batch(raw: DataFrame, loads: DataFrame, batch_date=None) -> DataFrame:
    """Raw table after loading one logical date's accepted files in file order.
    ``batch_date`` defaults to the latest date among the landed files."""
    if batch_date is None:
        day = loads.select(F.max("batch_date")).scalar()
    else:
        day = F.lit(batch_date).cast("date")
    return replay_price_loads(raw, loads.where(F.col("batch_date") == day))


def load_audit(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Per landed file: rows, acceptance, rejection reason, and the keys it inserts
    or updates when all files are replayed in order (0 for rejected files)."""
    typed = type_load_rows(loads)
    verdicts = file_verdicts(typed)
    accepted = (typed.join(verdicts.where("accepted").select("batch_file"), "batch_file")
                .withColumn("_order", F.struct(*[F.col(c) for c in LOAD_ORDER])))
    effects = key_effects(raw, accepted, "batch_file")
    return verdicts.join(effects, "batch_file", "left").select(
        "batch_file", "batch_date", "rows", "accepted", "reason",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"))


def load_lag_report(loads: DataFrame) -> DataFrame:
    """Per landed batch file: its logical date, rows, the earliest and latest parsed
    load stamp, and how many days the latest stamp's date trails the logical date.
    A re-delivered file with old stamps shows a large lag; applied by the
    unconditional upsert it would set those older stamps on newer rows."""
    typed = type_load_rows(loads)
    per_file = typed.groupBy("batch_file").agg(
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_stamp"),
        F.max("ingested_at").alias("last_stamp"))
    return per_file.select("batch_file", "batch_date", "rows", "first_stamp", "last_stamp",
                           F.datediff("batch_date", F.to_date("last_stamp")).cast("int").alias("stamp_lag_days"))
