"""Numeric expressions: parsing, rounding, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c, strip: str = "") -> Column:
    """Text to double; anything that is not a plain decimal number is null.

    ``strip`` lists characters removed first (for example ' ,' so that
    '12 345' and '12,345' both read 12345).  Spark's own cast would accept
    'nan', 'Infinity' and '1d', so the text is checked against a pattern.
    """
    text = _col(c).cast("string")
    if strip:
        text = F.regexp_replace(text, "[" + "".join("\\" + ch for ch in strip) + "]", "")
    text = F.trim(text) if not strip else text
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(c) -> Column:
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)



def expand_two_digit_year(c) -> Column:
    """Two-digit survey year to a calendar year.

    0, 99 and 999 are missing; 1-24 are 2000 + y; 25-98 are 1900 + y;
    every other value, four-digit years included, is null.
    """
    y = _col(c)
    return (F.when(y.between(1, 24), y + 2000)
             .when(y.between(25, 98), y + 1900)
             .otherwise(F.lit(None)).cast("int"))


def magnitude(c) -> Column:
    """Absolute value truncated to an integer."""
    return F.abs(_col(c)).try_cast("long")


def round_half_even(c, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as NumPy does."""
    scale = float(10 ** digits)
    col = _col(c).cast("double")
    if digits == 0:
        return F.rint(col)
    return F.rint(col * F.lit(scale)) / F.lit(scale)



def safe_ratio(a, b, on_zero=0.0) -> Column:
    """a / b, or ``on_zero`` when b is 0 (null stays null)."""
    num, den = _col(a).cast("double"), _col(b).cast("double")
    fallback = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(den == 0, fallback).otherwise(num / den)


def log_scale(c) -> Column:
    """ln(1 + max(value, 0)); null stays null."""
    col = _col(c).cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.log1p(F.when(col < 0, F.lit(0.0)).otherwise(col)))


def clip_lower(c, floor: float) -> Column:
    col = _col(c)
    return F.when(col < floor, F.lit(floor)).otherwise(col)


def default_out_of_range(c, low: float, high: float, default) -> Column:
    """The value if it lies from ``low`` to ``high``; ``default`` for all others, nulls included."""
    return F.when(_col(c).between(low, high), _col(c)).otherwise(F.lit(default))


def extract_year(c) -> Column:
    """First run of four digits in a text, as an integer."""
    return F.regexp_extract(_col(c), r"(\d{4})", 1).try_cast("int")
