"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(c, thousands: bool = True) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if thousands:
        return F.format_number(col.cast("long"), 0)
    return col.cast("long").cast("string")


def format_label(count, pct, thousands: bool = True) -> Column:
    """'12,345 (12.3%)': a count and a percentage with one decimal.

    The percentage should already be rounded; it is printed with one decimal.
    """
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(format_count(count, thousands), F.lit(" ("),
                    F.format_string("%.1f", p), F.lit("%)"))
