"""Batch CSV files: one header CSV per desk and logical date.

Written values must read back exactly, so timestamps are written with
microseconds and decimals as plain text.  Files are read as text by header name
and typed afterwards; a missing file is an empty batch with all nine columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.parsing import normalize_name, ntz_text, parse_decimal, parse_iso_date, parse_load_stamp
from candlewick.schemas import BAR_COLUMNS, MEASURES
from candlewick.sources.csv_files import quoted, read_csv_folder, write_csv_files

def batch_file_name(desk: Column | str, run_date: Column | str) -> Column:
    """Relative path of a run's batch file: ``<desk>/bars_<yyyymmdd>.csv``."""
    d = F.col(desk) if isinstance(desk, str) else desk
    r = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.concat(d, F.lit("/bars_"), F.date_format(r, "yyyyMMdd"), F.lit(".csv"))


def write_run_batches(runs: DataFrame, batches: DataFrame, root: str) -> list[str]:
    """Write each run's rows of ``batches`` (keyed by run_id) as one header CSV at
    ``<root>/<desk>/bars_<yyyymmdd>.csv``, replacing an earlier file of the same
    desk and date; a run without rows still gets a header-only file.  All files are
    written by one Spark job.  Returns the relative file names written."""
    files = runs.select("run_id", batch_file_name("desk", "run_date").alias("file"))
    cells = [ntz_text(c) if c == "ingested_at" else F.col(c) for c in BAR_COLUMNS]
    lines = batches.join(files, "run_id").select("file", F.concat_ws(",", *[quoted(c) for c in cells]).alias("line"))
    header = F.lit(",".join(c.upper() for c in BAR_COLUMNS))
    return write_csv_files(files.select("file", header.alias("line")), lines, root)


def read_batch_csv(spark: SparkSession, root: str, batch_files: list[str]) -> DataFrame:
    """Read the named batch CSV files below ``root`` in one scan, as text by header name.
    Names are folded as those of vendor files; a missing file contributes no rows."""
    names = spark.createDataFrame([(name,) for name in batch_files], "batch_file string")
    return read_csv_folder(spark, root, normalize_name).join(names, "batch_file", "left_semi")


def type_batch(text: DataFrame) -> DataFrame:
    """Typed bars of batch CSV text (no acceptance test)."""
    return text.select(
        "batch_file", "symbol", parse_iso_date("price_date").alias("price_date"),
        *[parse_decimal(c).alias(c) for c in MEASURES],
        parse_load_stamp("ingested_at").alias("ingested_at"))

