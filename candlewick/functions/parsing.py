"""Parsing of vendor and batch-file text into typed columns.

All parsers are null-tolerant: text that does not parse gives NULL instead of an
error, so one junk cell never fails a whole Spark job under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schemas import PRICE

# Dates in vendor files and batch files: ISO text, optionally followed by a midnight
# UTC time (the vendor's index format).
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
VENDOR_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00\+00:00)?\z"
# Load stamps: date, time, an optional fraction of up to six digits, optional UTC offset.
LOAD_STAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Decimal text (plain or exponent notation) to ``decimal(38,8)``, rounding half
    up; blank, NaN or junk gives NULL.  Text goes straight to decimal, never
    through a double, so 17 significant digits survive."""
    return _col(c).try_cast(PRICE)


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` text to a date; anything else, or an impossible
    calendar day, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def vendor_date_is_valid(c: Column | str) -> Column:
    """True when a non-NULL vendor date cell is a real ``YYYY-MM-DD`` day, with or
    without a trailing `` 00:00:00+00:00``."""
    c = _col(c)
    return c.rlike(VENDOR_DATE_RE) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()


def parse_vendor_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(vendor_date_is_valid(c), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_load_stamp(c: Column | str) -> Column:
    """Load stamp text to ``timestamp_ntz`` holding UTC wall time.  A ``+00:00``
    suffix is accepted and dropped; other text gives NULL."""
    c = _col(c)
    wall = F.regexp_replace(c, r"\+00:00$", "")
    return F.when(c.rlike(LOAD_STAMP_RE), wall.try_cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the given wall time, whatever the
    session time zone (a Python datetime passed to ``F.lit`` would be shifted)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def ntz_text(c: Column | str) -> Column:
    """Wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text.  Built from the
    plain cast to text (which is exact for ``timestamp_ntz``, unlike
    ``date_format``, which goes through the session time zone) with the fraction
    padded to six digits."""
    text = _col(c).cast("string")
    fraction = F.when(F.length(text) > 20, F.substring(text, 21, 6)).otherwise(F.lit(""))
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (fractions kept) for wall-clock
    timestamps, computed without any time-zone conversion."""
    return (F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000)).cast("double")


def normalize_name(c: Column | str) -> Column:
    """Vendor column name to warehouse column name: trim, lower-case, spaces to
    underscores, and ``date`` becomes ``price_date``."""
    folded = F.replace(F.lower(strip_space(c)), F.lit(" "), F.lit("_"))
    return F.when(folded == "date", F.lit("price_date")).otherwise(folded)


def split_ticker_list(c: Column | str) -> Column:
    """Typed ticker setting to an array of symbols: split on commas, trim, upper-case,
    drop blanks, keep repeats and list order."""
    entries = F.transform(F.split(_col(c), ","), lambda x: F.upper(strip_space(x)))
    return F.filter(entries, lambda x: x != "")
