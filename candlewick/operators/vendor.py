"""Cleaning landed vendor downloads into typed daily bars.

A vendor file is one ticker's download for one extract run: a header (names in
file order, optionally with an upper name level per position for two-level
files) and rows of text cells aligned with it.  Cleaning rules:

* names are trimmed, lower-cased, spaces become underscores, ``date`` becomes
  ``price_date``;
* a two-level file takes the date position plus the positions grouped under its
  own ticker, or every position when none is;
* a file fails whole when a taken name repeats, when price_date, open, high, low
  or close is missing, or when a non-NULL date cell is not ``YYYY-MM-DD``
  (optionally followed by `` 00:00:00+00:00``);
* rows with a NULL date cell are dropped; a missing ``adj_close`` column copies
  close, a missing ``volume`` column is 0, NULL cells stay NULL; numbers round
  half up to 8 places and junk becomes NULL; extra columns are dropped.

Header work is done once per file with array higher-order functions (no
explode).  The file verdict needs every row, so it is an aggregate per file
joined back to the rows; that per-file table is small and is broadcast by
adaptive execution after its size is measured, so a huge file is never funnelled
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.indicators import changed_columns
from candlewick.functions.parsing import (
    normalize_name,
    parse_decimal,
    parse_vendor_date,
    split_ticker_list,
    vendor_date_is_valid,
)
from candlewick.schemas import BAR_COLUMNS, KEY, MEASURES, PRICE

REQUIRED = ["price_date", "open", "high", "low", "close"]
FIELDS = ["price_date"] + MEASURES
EXTRACT_COLUMNS = ["run_id"] + BAR_COLUMNS


# ---------------------------------------------------------------- runs and symbols

def counted_runs(runs: DataFrame) -> DataFrame:
    """The run that counts for each desk and logical date: its highest attempt."""
    best = F.max_by(F.struct(*[F.col(c) for c in runs.columns]), F.col("attempt"))
    return runs.groupBy("desk", "run_date").agg(best.alias("_r")).select("_r.*")


def requested_symbols(runs: DataFrame) -> DataFrame:
    """One row per run and kept ticker entry, 1-based position in list order."""
    return runs.select("run_id", F.posexplode(split_ticker_list("ticker_list")).alias("_p", "symbol")) \
        .select("run_id", (F.col("_p") + 1).cast("int").alias("position"), "symbol")


# ---------------------------------------------------------------- headers

def normalize_vendor_headers(files: DataFrame) -> DataFrame:
    """One row per file and header position: raw name, upper name level and the
    warehouse name it feeds."""
    return files.select("file_id", "header_group", F.posexplode("header").alias("position", "raw_name")).select(
        "file_id", F.col("position").cast("int").alias("position"), "raw_name",
        F.try_element_at("header_group", F.col("position") + 1).alias("name_group"),
        normalize_name("raw_name").alias("name"))


def _entries() -> Column:
    return F.transform("header", lambda x, i: F.struct(
        i.alias("pos"), normalize_name(x).alias("name"),
        F.try_element_at(F.col("header_group"), i + 1).alias("grp")))


def _position_of(taken: Column, name: str) -> Column:
    return F.try_element_at(F.filter(taken, lambda e: e["name"] == F.lit(name)), F.lit(1))["pos"]


def file_layouts(files: DataFrame) -> DataFrame:
    """Per vendor file: the header verdict and the cell position of each field."""
    entries = _entries()
    flat = F.col("header_group").isNull()
    own = F.exists(entries, lambda e: e["grp"] == F.col("symbol"))
    taken = F.filter(entries, lambda e: flat | ~own | (e["grp"] == F.lit("")) | (e["grp"] == F.col("symbol")))
    with_taken = files.withColumn("_taken", taken)
    names = F.transform("_taken", lambda e: e["name"])
    repeated = F.size(names) != F.size(F.array_distinct(names))
    missing = ~F.forall(F.array(*[F.lit(n) for n in REQUIRED]), lambda n: F.array_contains(names, n))
    header_fail = (F.when(repeated, F.lit("repeated_name")).when(missing, F.lit("missing_column")))
    return with_taken.select(
        "file_id", "run_id", "symbol", "fetched_at",
        header_fail.alias("header_fail"),
        *[_position_of(F.col("_taken"), f).alias(f"pos_{f}") for f in FIELDS])


def _cell(field: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(f"pos_{field}") + 1)


def _located_rows(layouts: DataFrame, rows: DataFrame) -> DataFrame:
    """Vendor rows beside their file's layout, with the date cell and its check."""
    joined = rows.join(layouts, "file_id")
    date_cell = _cell("price_date")
    return joined.withColumn("_date_cell", date_cell).withColumn(
        "_bad_date", F.col("_date_cell").isNotNull() & ~vendor_date_is_valid(F.col("_date_cell")))


def file_verdicts(layouts: DataFrame, rows: DataFrame) -> DataFrame:
    """Per vendor file: rows received, rows kept, status and failure reason."""
    located = _located_rows(layouts.where(F.col("header_fail").isNull()), rows)
    per_file = located.groupBy("file_id").agg(
        F.count_if(F.col("_date_cell").isNotNull()).alias("_with_date"),
        F.count_if("_bad_date").alias("_bad_dates"))
    received = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_in"))
    out = (layouts.select("file_id", "run_id", "symbol", "header_fail")
           .join(received, "file_id", "left").join(per_file, "file_id", "left"))
    reason = F.coalesce(F.col("header_fail"), F.when(F.col("_bad_dates") > 0, F.lit("bad_date")))
    kept = F.when(reason.isNull(), F.coalesce(F.col("_with_date"), F.lit(0))).otherwise(F.lit(0))
    status = F.when(reason.isNotNull(), F.lit("failed")).when(kept == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return out.select(
        "file_id", "run_id", "symbol",
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("long").alias("rows_in"),
        kept.cast("long").alias("rows_kept"), status.alias("status"), reason.alias("fail_reason"))


def clean_vendor_rows(layouts: DataFrame, rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Typed nine-column bars (plus run_id) of the files that passed cleaning."""
    passed = layouts.where(F.col("header_fail").isNull()).join(
        verdicts.where(F.col("status") != "failed").select("file_id"), "file_id", "left_semi")
    located = _located_rows(passed, rows).where(F.col("_date_cell").isNotNull())
    close = parse_decimal(_cell("close"))
    adj = F.when(F.col("pos_adj_close").isNotNull(), parse_decimal(_cell("adj_close"))).otherwise(close)
    volume = F.when(F.col("pos_volume").isNotNull(), parse_decimal(_cell("volume"))).otherwise(F.lit(0).cast(PRICE))
    return located.select(
        "run_id", "symbol",
        parse_vendor_date(F.col("_date_cell")).alias("price_date"),
        parse_decimal(_cell("open")).alias("open"),
        parse_decimal(_cell("high")).alias("high"),
        parse_decimal(_cell("low")).alias("low"),
        close.alias("close"), adj.alias("adj_close"), volume.alias("volume"),
        F.col("fetched_at").alias("ingested_at"))


def files_of_counted_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    return files.join(counted_runs(runs).select("run_id"), "run_id", "left_semi")


def extract_vendor_bars(runs: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cleaned bars of the counted runs' vendor files; failed files give nothing."""
    layouts = file_layouts(files_of_counted_runs(runs, files))
    verdicts = file_verdicts(layouts, rows)
    return clean_vendor_rows(layouts, rows, verdicts)


def vendor_landing_audit(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per landed vendor file (every attempt): rows in, rows kept, status, reason."""
    return file_verdicts(file_layouts(files), rows)


def _group_position(field: str) -> Column:
    """Position of ``field`` among the positions grouped under ``group_symbol``."""
    def matches(e: Column) -> Column:
        return (e["grp"] == F.col("group_symbol")) & (e["name"] == F.lit(field))
    return F.try_element_at(F.filter("_e", matches), F.lit(1))["pos"]


def flatten_vendor_columns(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Two-level files split into one long row set per ticker group: for every row
    and every non-empty group, the date text and the group's field cells as text."""
    two_level = files.where(F.col("header_group").isNotNull()).withColumn("_e", _entries())
    groups = two_level.select(
        "file_id", "_e",
        F.explode(F.array_distinct(F.filter(F.col("header_group"), lambda g: g != F.lit("")))).alias("group_symbol"))
    date_pos = F.try_element_at(F.filter("_e", lambda e: e["grp"] == F.lit("")), F.lit(1))["pos"]
    layout = groups.select(
        "file_id", "group_symbol", date_pos.alias("pos_date"),
        *[_group_position(f).alias(f"pos_{f}") for f in MEASURES])
    joined = rows.join(layout, "file_id")
    return joined.select(
        "file_id", "group_symbol", "row_no",
        F.try_element_at("cells", F.col("pos_date") + 1).alias("date_text"),
        *[F.try_element_at("cells", F.col(f"pos_{f}") + 1).alias(f) for f in MEASURES])


# ---------------------------------------------------------------- run-level reports

def scan_price_history(runs: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cleaned bars of each counted run's requested symbols inside its lookback
    window ``[run_date - lookback_days, run_date)``."""
    bars = extract_vendor_bars(runs, files, rows)
    wanted = (requested_symbols(runs).select("run_id", "symbol").distinct()
              .join(runs.select("run_id", "run_date", "lookback_days"), "run_id"))
    joined = bars.join(wanted, ["run_id", "symbol"])
    inside = ((F.col("price_date") >= F.date_sub(F.col("run_date"), F.col("lookback_days")))
              & (F.col("price_date") < F.col("run_date")))
    return joined.where(inside).select(*EXTRACT_COLUMNS)


def skipped_symbols(counted: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Requested symbols of the ``counted`` runs that yield no cleaned row, from the
    per-file ``verdicts`` of those runs: 'failed' (a file for it failed), 'empty'
    (files without usable rows) or 'no_file'."""
    wanted = requested_symbols(counted).select("run_id", "symbol").distinct()
    per_symbol = verdicts.groupBy("run_id", "symbol").agg(
        F.count_if(F.col("status") == "failed").alias("_failed"),
        F.count(F.lit(1)).alias("_files"),
        F.sum("rows_kept").alias("_kept"))
    joined = wanted.join(per_symbol, ["run_id", "symbol"], "left")
    reason = (F.when(F.col("_failed") > 0, F.lit("failed"))
              .when(F.col("_files") > 0, F.lit("empty"))
              .otherwise(F.lit("no_file")))
    return (joined.where(F.coalesce(F.col("_kept"), F.lit(0)) == 0)
            .select("run_id", "symbol", reason.alias("reason")))


def skipped_symbol_report(runs: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Requested symbols that a counted run could not deliver, with the reason."""
    layouts = file_layouts(files_of_counted_runs(runs, files))
    return skipped_symbols(counted_runs(runs), file_verdicts(layouts, rows))


def run_attempt_audit(runs: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per desk and logical date: attempts, the counted run and what it requested,
    landed and delivered."""
    latest = F.max_by(F.struct("run_id", "ticker_list"), F.col("attempt"))
    counted = runs.groupBy("desk", "run_date").agg(F.count(F.lit(1)).alias("attempts"), latest.alias("_r")).select(
        "desk", "run_date", "attempts", F.col("_r.run_id").alias("run_id"),
        F.size(split_ticker_list("_r.ticker_list")).alias("requested"))
    per_run = file_verdicts(file_layouts(files), rows).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct(F.when(F.col("rows_kept") > 0, F.col("symbol"))).alias("delivered"))
    return counted.join(per_run, "run_id", "left").select(
        "desk", "run_date", "attempts", F.col("run_id").alias("counted_run_id"),
        *[F.greatest(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["requested", "files", "delivered"]])


def vendor_price_diffs(runs: DataFrame, files: DataFrame, rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Freshly extracted bars that differ from stored rows of the same exact key,
    with the names of the differing measures."""
    bars = extract_vendor_bars(runs, files, rows).select(
        "run_id", *KEY, *[F.col(c).alias(f"v_{c}") for c in MEASURES])
    stored = raw.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in MEASURES])
    pairs = bars.join(stored, KEY).withColumn("changed", changed_columns(MEASURES, "s_", "v_"))
    return pairs.where(F.size("changed") > 0).select(
        "run_id", *KEY, F.col("s_close").alias("stored_close"), F.col("v_close").alias("vendor_close"), "changed")


def run_batches(runs: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cleaned bars of counted runs with the run's apply order (started_at, run_id)."""
    bars = extract_vendor_bars(runs, files, rows)
    order = counted_runs(runs).select("run_id", F.struct("started_at", "run_id").alias("_order"))
    return bars.join(order, "run_id")
