"""Fixed schemas of the stored tables and the names of their columns."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 8)
MEAN = T.DecimalType(38, 12)
MOMENTUM = T.DecimalType(38, 13)

KEY = ["symbol", "price_date"]
MEASURES = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_COLUMNS = KEY + MEASURES + ["ingested_at"]
VERSION_COLUMNS = ["updated_at", "valid_from", "valid_to", "scd_id"]
HISTORY_COLUMNS = BAR_COLUMNS + VERSION_COLUMNS
MART_COLUMNS = ["symbol", "price_date", "close", "sma_5", "sma_20", "sma_50",
                "momentum_5d_pct", "bull_signal_cross"]

RAW_PRICES = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("price_date", T.DateType())]
    + [T.StructField(c, PRICE) for c in MEASURES]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

PRICE_HISTORY = T.StructType(
    RAW_PRICES.fields
    + [T.StructField("updated_at", T.TimestampNTZType()),
       T.StructField("valid_from", T.TimestampNTZType()),
       T.StructField("valid_to", T.TimestampNTZType()),
       T.StructField("scd_id", T.StringType())]
)

STAGED_PRICES = T.StructType([f for f in RAW_PRICES.fields if f.name != "ingested_at"])

# Landed batch CSV cells, all text, with the file they came from.
PRICE_LOADS = T.StructType(
    [T.StructField("batch_file", T.StringType()), T.StructField("batch_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in BAR_COLUMNS]
)

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("desk", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("ticker_list", T.StringType()),
    T.StructField("lookback_days", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

VENDOR_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("header_group", T.ArrayType(T.StringType())),
])

VENDOR_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SESSION_CHANNELS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SESSION_STAMPS = T.StructType([
    T.StructField("sessionId", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

SESSION_SUMMARY = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("event_count", T.LongType()),
])

CHECK_VERDICT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("should_warn", T.BooleanType()),
    T.StructField("should_error", T.BooleanType()),
])


# The input tables by name, so scans need no schema-inference pass.
TABLES = {
    "stored_prices": RAW_PRICES,
    "price_versions": PRICE_HISTORY,
    "price_loads": PRICE_LOADS,
    "ingest_runs": INGEST_RUNS,
    "vendor_files": VENDOR_FILES,
    "vendor_rows": VENDOR_ROWS,
    "session_channels": SESSION_CHANNELS,
    "session_stamps": SESSION_STAMPS,
}
