"""Indicator and comparison expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Closes below 10^12 fit decimal(20,8), for which Spark's decimal division keeps 13
# fractional digits: (c - p) * 100 / p is decimal(38,13), rounded half up.
_NARROW = T.DecimalType(20, 8)
_RESULT = T.DecimalType(38, 13)
# Decimals without a fraction lose no digits in Spark's arithmetic; they overflow instead,
# which the try functions turn into NULL.
_WHOLE = T.DecimalType(38, 0)

SPLIT = 10**10  # closes are summed in two parts: multiples of this, and what is left


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast(T.DecimalType(len(str(number)), 0))


def _scaled(number: Column, exponent: int, result: T.DataType) -> Column:
    """``number * 10 ** exponent``, without the digits that decimal arithmetic would lose."""
    return F.concat(number.cast("string"), F.lit(f"E{exponent}")).try_cast(result)


def _apart(function: Callable[..., Column], *inputs: Column) -> Column:
    """``function`` of the inputs, kept out of the code that Spark generates.

    The long branches for huge closes would swell that code beyond what the JVM compiles,
    and slow every row.  Functions on arrays are interpreted, and only where they are needed.
    """
    packed = F.array(F.struct(*[x.alias(f"x{k}") for k, x in enumerate(inputs)]))
    return F.transform(packed, lambda row: function(*[row[f"x{k}"] for k in range(len(inputs))]))[0]


def momentum_pct(close: Column, previous: Column) -> Column:
    """Percent change of ``close`` against ``previous``; NULL when either is NULL or
    ``previous`` is zero.  Exact for closes below 10^27; beyond that it has the precision
    of a double, and is NULL if it does not fit ``decimal(38,13)``."""
    c, p = close.try_cast(_NARROW), previous.try_cast(_NARROW)
    narrow = ((c - p) * F.lit(100) / F.nullif(p, F.lit(0).cast(_NARROW))).cast(_RESULT)
    rough = (close.cast("double") / F.nullif(previous.cast("double"), F.lit(0.0)) - 1) * 100
    return F.coalesce(narrow, _apart(_long_division, close, previous), rough.try_cast(_RESULT))


def _long_division(close: Column, previous: Column) -> Column:
    """``(close - previous) * 100 / previous`` to 13 decimals, half up: whole percents first, then
    four decimals at a time, so that remainders fit their type."""
    c, p = _scaled(close, 8, _WHOLE), _scaled(F.when(previous != 0, previous), 8, _WHOLE)

    def state(rest: Column, out: Column) -> Column:
        return F.struct(rest.try_cast(_WHOLE).alias("rest"), out.try_cast(_WHOLE).alias("out"), p.alias("p"))

    def step(so_far: Column, factor: Column) -> Column:
        scaled = F.try_multiply(so_far["rest"], F.when(factor == 1, 100).otherwise(factor).cast(T.DecimalType(5, 0)))
        rest = F.try_mod(scaled, so_far["p"])
        digits = F.try_divide(F.try_subtract(scaled, rest), so_far["p"])
        return state(rest, F.try_add(F.try_multiply(so_far["out"], factor.cast(T.DecimalType(5, 0))), digits.try_cast(_WHOLE)))

    def rounded(last: Column) -> Column:
        half = F.try_multiply(F.abs(last["rest"]), _whole(2)) >= F.abs(last["p"])
        up = F.when(half, F.signum(last["rest"].cast("double")) * F.signum(last["p"].cast("double"))).otherwise(F.lit(0.0))
        return _scaled(F.try_add(last["out"], up.cast(T.DecimalType(1, 0))), -13, _RESULT)

    factors = F.array(*map(F.lit, (1, 10**4, 10**4, 10**4, 10)))  # the first step only moves to percents
    return F.aggregate(factors, state(F.try_subtract(c, p), F.lit(0)), step, rounded)


def split_close(close: Column) -> tuple[Column, Column]:
    """``close`` in two parts whose running sums cannot overflow: how many times it holds
    ``SPLIT``, and the rest, both with the sign of the close."""
    large = F.abs(close) >= SPLIT
    low = F.when(large, close % _whole(SPLIT)).otherwise(close).cast(T.DecimalType(18, 8))
    # Without its low part a large close is whole, so this cast drops zeros only.
    high = F.when(large, (close - low).cast(T.DecimalType(30, 0)) / _whole(SPLIT)).otherwise(F.lit(0))
    return high.cast(T.DecimalType(20, 0)), low


def means_of_parts(frames: list[Column], result: T.DataType) -> list[Column]:
    """``(high * SPLIT + low) / count`` of each struct, rounded half up to 12 decimals, for counts
    up to 50.

    The quotient's fraction beyond the 12th digit is a multiple of ``1 / count``, so rounding
    at 19 digits first changes nothing.  NULL when ``count`` is zero or the mean does not fit.
    """
    large = F.transform(F.array(*frames), lambda f: _divided(f["high"].try_cast("long"), f["low"], f["count"]))
    return [F.when(frame["high"] == 0, F.round(frame["low"] / F.nullif(frame["count"], F.lit(0)).cast(T.DecimalType(10, 0)), 12)
                   .cast(result)).when(frame["count"] > 0, large[k].try_cast(result)) for k, frame in enumerate(frames)]


def _divided(high: Column, low: Column, count: Column) -> Column:
    """The mean as text: first how often ``high`` holds ``count``, then the quotient of the rest."""
    left = high % count
    times = ((high - left).cast(T.DecimalType(19, 0)) / count.cast(T.DecimalType(10, 0))).cast("long")
    return _apart(_joined, times, left.cast(T.DecimalType(2, 0)) * _whole(SPLIT) + low, count)


def _joined(times: Column, rest: Column, count: Column) -> Column:
    # Closes of both signs can leave a rest against the sign of the mean; half up needs them equal.
    against = F.when(F.signum(times) * F.signum(rest.cast("double")) < 0, F.signum(times).cast("int")).otherwise(F.lit(0))
    rest = rest + against.cast(T.DecimalType(1, 0)) * _whole(SPLIT) * count.cast(T.DecimalType(2, 0))
    fraction = F.round(rest.cast(T.DecimalType(22, 8)) / count.cast(T.DecimalType(10, 0)), 12) * _whole(10**12)
    whole = F.try_multiply((times - against).cast(T.DecimalType(19, 0)), _whole(SPLIT * 10**12))
    return F.concat(F.try_add(whole, fraction.cast(_WHOLE)).cast("string"), F.lit("E-12"))


def trend_flag(fast: Column, slow: Column) -> Column:
    """1 when the fast mean is above the slow one, else 0 (ties and NULLs included)."""
    return F.when(fast > slow, F.lit(1)).otherwise(F.lit(0)).cast("int")


def changed_columns(names: list[str], left_prefix: str, right_prefix: str) -> Column:
    """Array of the column names whose values differ between two prefixed copies,
    NULL counting as equal to NULL, in the given order."""
    flags = [F.when(~F.col(f"{left_prefix}{n}").eqNullSafe(F.col(f"{right_prefix}{n}")), F.lit(n))
             for n in names]
    return F.array_compact(F.array(*flags))
