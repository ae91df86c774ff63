"""Key expressions of the raw bar table and its history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.parsing import ntz_text


def history_key(symbol: Column | str = "symbol", price_date: Column | str = "price_date") -> Column:
    """Text key of a bar: the symbol immediately followed by the ISO date, no separator."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    d = F.col(price_date) if isinstance(price_date, str) else price_date
    return F.concat(s, d.cast("string"))


def scd_id(symbol: Column | str, price_date: Column | str, stamp: Column | str) -> Column:
    """Version id: lower-case hex MD5 of the history key, a vertical bar and the
    version's stamp written with microseconds."""
    t = F.col(stamp) if isinstance(stamp, str) else stamp
    text = F.concat(history_key(symbol, price_date), F.lit("|"), ntz_text(t))
    return F.md5(text)
