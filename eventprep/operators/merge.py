"""Keyed upsert: apply a change set to a table instead of replacing it whole."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, changes: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Every row of ``changes`` plus every ``target`` row whose key ``changes`` lacks.

    ``changes`` must hold at most one row per key; NULL is a key value like any
    other.  Applying the same changes twice gives the same result.
    """
    keys = list(keys)
    changed = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    kept = target.join(changed, same, "left_anti")
    return changes.select(*target.columns).unionByName(kept)
