"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, as Python's str.strip() removes it.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove all surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def normalize_text(c, case: str | None = None) -> Column:
    """Strip surrounding white space, then optionally change case."""
    out = strip_ws(c)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return out


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter or starts the text.

    All other letters become lower case, so 'guinea-bissau' gives
    'Guinea-Bissau' and 'x (federal republic of)' gives
    'X (Federal Republic Of)'.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})(?=\p{L})")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def shorten(c, n: int, ellipsis: str = "...") -> Column:
    """The text itself if at most n characters, else its first n plus an ellipsis."""
    col = _col(c)
    return F.when(F.length(col) > n, F.concat(F.substring(col, 1, n), F.lit(ellipsis))).otherwise(col)
