"""Null-key tests: is a key missing, blank or a written-out null marker?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a missing key when it appears anywhere in a key value.
NULL_MARKERS = ("NULL", "null")


def _bad_value(c: Column, markers: tuple[str, ...], match: str) -> Column:
    text = c.cast("string")
    if match == "contains":
        hits = [text.contains(m) for m in markers]
    elif match == "exact":
        hits = [text == m for m in markers]
    else:
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    return reduce(lambda a, b: a | b, [text.isNull(), text == ""] + hits)


def null_key_condition(
    columns: list[str] | tuple[str, ...],
    markers: tuple[str, ...] = NULL_MARKERS,
    match: str = "contains",
) -> Column:
    """True when any key column is NULL, empty, or holds a null marker; never NULL.

    ``match="contains"`` rejects a value with a marker anywhere in it (so
    ``ANNULLED`` counts); ``match="exact"`` only rejects the bare marker.
    Values are tested as stored, case-sensitively and without trimming.
    """
    if not columns:
        raise ValueError("at least one key column is required")
    return reduce(lambda a, b: a | b, [_bad_value(F.col(c), markers, match) for c in columns])


def null_key_reason(c: str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Why a key value fails the test: ``null``, ``empty``, ``contains_null``, or NULL if it passes."""
    text = F.col(c).cast("string")
    contains = reduce(lambda a, b: a | b, [text.contains(m) for m in markers])
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(contains, F.lit("contains_null"))
    )
