"""Cleansing steps: casts, case and space normalisation, null-key split.

Every step is a projection or a filter over built-in expressions, so Spark
collapses a whole chain into one whole-stage-codegen stage and the same code
runs on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventprep.functions.keys import NULL_MARKERS, null_key_condition
from eventprep.functions.parse import parse_as, parse_timestamp
from eventprep.functions.text import trim_spaces
from eventprep.spec import Cast, DatasetSpec


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order, in one projection."""
    return df.withColumns(exprs) if exprs else df


def cast_columns(df: DataFrame, casts: dict[str, str] | Iterable[Cast], tz: str = "UTC") -> DataFrame:
    """Cast text columns in place; unreadable values become NULL, never an error.

    ``casts`` maps column -> Spark type name (``double``, ``int``, ...), or is a
    list of :class:`Cast` entries, which may also request pattern-based
    timestamps.
    """
    if isinstance(casts, dict):
        casts = [Cast(c, t) for c, t in casts.items()]
    return _replace(df, {c.column: parse_as(c.column, c.kind, c.pattern, tz) for c in casts})


def parse_timestamps(df: DataFrame, column: str, pattern: str, tz: str = "UTC") -> DataFrame:
    """Parse one text column as timestamps with ``pattern``; unreadable text gives NULL."""
    return _replace(df, {column: parse_timestamp(column, pattern, tz)})


def upper_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Upper-case text columns (all string columns by default); other types are kept."""
    return _replace(df, {c: F.upper(F.col(c)) for c in _string_columns(df, columns)})


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces from text columns (all string columns by default)."""
    return _replace(df, {c: trim_spaces(c) for c in _string_columns(df, columns)})


def lower_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case the listed columns only."""
    return _replace(df, {c: F.lower(F.col(c)) for c in columns})


def as_text(df: DataFrame, lower: Iterable[str] = ()) -> DataFrame:
    """Every column as trimmed, upper-case text, or lower-case for those in ``lower``.

    Times are written in UTC whatever the session's zone, as ``2026-03-01 09:05:00``.
    """
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")

    def text(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            value = epoch + F.make_dt_interval(secs=F.unix_micros(value).cast("decimal(24,6)") / 1_000_000)
        return F.upper(trim_spaces(value.cast("string")))

    return lower_columns(df.select(*(text(f).alias(f.name) for f in df.schema.fields)), lower)


def flag_null_keys(
    df: DataFrame,
    keys: Iterable[str],
    flag: str = "null_flag",
    markers: tuple[str, ...] = NULL_MARKERS,
    match: str = "contains",
) -> DataFrame:
    """Add a boolean ``flag``: true when any key is NULL, empty or holds a null marker."""
    return df.withColumn(flag, null_key_condition(list(keys), markers, match))


def split_null_keys(
    df: DataFrame,
    keys: Iterable[str],
    flag: str = "null_flag",
    markers: tuple[str, ...] = NULL_MARKERS,
    match: str = "contains",
) -> tuple[DataFrame, DataFrame]:
    """Split rows on the null-key test: ``(clean rows, rejected rows with flag = true)``."""
    bad = null_key_condition(list(keys), markers, match)
    clean = df.where(~bad)
    rejected = df.where(bad).withColumn(flag, F.lit(True))
    return clean, rejected


def normalise(df: DataFrame, spec: DatasetSpec, tz: str = "UTC") -> DataFrame:
    """Trim and upper-case every text column, then parse the spec's typed columns.

    Trimming comes before parsing, so padded values still parse, and the
    parsed columns keep their types (upper-casing only touches text).
    """
    text_cols = [c for c in spec.columns if c in df.columns]
    exprs = {c: F.upper(trim_spaces(c)) for c in text_cols}
    for cast in spec.casts:
        exprs[cast.column] = parse_as(exprs[cast.column], cast.kind, cast.pattern, tz)
    return _replace(df, exprs)
