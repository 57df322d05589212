"""Exact arithmetic, rounding and formatting expressions.

Money is kept in exact decimals end to end. Reports round ratios half away
from zero *from the exact value*: dividing two decimals in Spark first rounds
the quotient to a fixed scale, and rounding that again can move a value that
sits just below a half-way point. ``round_ratio`` therefore works on whole
numbers with integer division, which is exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative whole decimals, exactly."""
    return ((x - F.pmod(x, y)) / y).cast(WIDE)


def round_ratio(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` digits, as double.

    ``num`` is an exact decimal or integer holding at most ``num_scale``
    fractional digits, ``den`` a non-negative count. A zero or NULL
    denominator gives NULL, as does a NULL numerator.
    """
    a = (num * F.lit(10**num_scale)).cast(WIDE)
    b = (den * F.lit(10**num_scale)).cast(WIDE)
    scale = F.lit(10**places).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    q = _int_div(two * F.abs(a) * scale + b, two * b)
    signed = F.when(a < 0, -q).otherwise(q)
    return F.when(b > 0, signed.cast("double") / F.lit(float(10**places))).otherwise(
        F.lit(None).cast("double")
    )


def money(c: Column) -> Column:
    """An exact two-place decimal rounded half away from zero, as double."""
    return F.round(c, 2).cast("double")


def safe_divide(num: Column, den: Column) -> Column:
    """Unrounded double ratio; NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def month_key(d: Column) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(d, "yyyy-MM")


def percent_label(fraction: Column) -> Column:
    """0.05 becomes ``5%``: the fraction times 100, rounded to a whole number."""
    return F.concat(F.round(fraction * F.lit(100), 0).cast("int").cast("string"), F.lit("%"))


def utc_date(ts: Column, session_tz: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz")))
