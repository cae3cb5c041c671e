"""Cleansing chain for one feed, driven by its :class:`DatasetSpec`.

trim + upper-case every text column -> parse typed columns -> split on the
null-key test (rejected rows go to quarantine) -> one row per dedup key ->
lower-case the spec's columns.  Keys are normalised before the dedup and the
join, so matching ignores case and outer spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventprep.operators.cleanse import lower_columns, normalise, split_null_keys
from eventprep.operators.dedup import first_per_key
from eventprep.spec import DatasetSpec


@dataclass(frozen=True)
class Cleansed:
    """Every stage of one feed's cleansing, as lazy DataFrames."""

    normalised: DataFrame  # all rows, trimmed, upper-cased and parsed
    valid: DataFrame  # rows passing the null-key test
    rejected: DataFrame  # rows failing it, with null_flag = true
    deduplicated: DataFrame  # one row per dedup key, before lower-casing
    result: DataFrame  # the cleansed feed


def cleanse(df: DataFrame, spec: DatasetSpec, tz: str = "UTC") -> Cleansed:
    """Run the cleansing chain of ``spec`` over a raw all-string DataFrame."""
    norm = normalise(df.select(*spec.columns), spec, tz)
    valid, rejected = split_null_keys(norm, spec.key_columns)
    dedup = first_per_key(valid, spec.dedup_keys, spec.survivor_order)
    result = lower_columns(dedup, spec.lower_columns)
    return Cleansed(norm, valid, rejected, dedup, result)
