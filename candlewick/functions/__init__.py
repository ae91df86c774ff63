"""Column expressions built from ``pyspark.sql.functions`` only, so they stay inside
whole-stage code generation."""

from candlewick.functions.parsing import (
    normalize_name,
    ntz_literal,
    ntz_text,
    seconds_between,
    parse_decimal,
    parse_iso_date,
    parse_load_stamp,
    parse_vendor_date,
    split_ticker_list,
    strip_space,
    vendor_date_is_valid,
)
from candlewick.functions.keys import history_key, scd_id
from candlewick.functions.indicators import changed_columns, momentum_pct, trend_flag

__all__ = [
    "normalize_name", "ntz_literal", "ntz_text", "seconds_between", "parse_decimal", "parse_iso_date", "parse_load_stamp",
    "parse_vendor_date", "split_ticker_list", "strip_space", "vendor_date_is_valid",
    "history_key", "scd_id", "changed_columns", "momentum_pct", "trend_flag",
]
