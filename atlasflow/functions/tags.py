"""Tag-set expressions over labels that combine several terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_tags(c, vocabulary: Sequence[str]) -> Column:
    """Vocabulary terms contained in the label (case-sensitive), in vocabulary order.

    Labels are never split on commas, since terms may contain commas.
    A null label has no tags.
    """
    label = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    terms = F.array(*[F.lit(t) for t in vocabulary])
    return F.filter(terms, lambda t: label.contains(t))



def match_any_tag(tags, wanted: Sequence[str]) -> Column:
    """True when the tag array shares a term with ``wanted``."""
    return F.arrays_overlap(tags, F.array(*[F.lit(t) for t in wanted]))
