"""Duplicate removal: exact repeats, first row per key, latest row per key.

"First row per key" is ``row_number() = 1`` over the key ordered by the
survivor order.  Spark plans that filter as a window group limit: each task
keeps only its best row per key *before* the shuffle and the final pick runs
after it, so a key holding a third of all rows costs one row per task in the
exchange instead of sending every one of its rows to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(df: DataFrame, keys: list[str], order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort columns for ``order`` (NULLs last), then every other column as a tie-break."""
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    return cols + [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]


def first_per_key(
    df: DataFrame, keys: Iterable[str], order: Sequence[tuple[str, bool]] = ()
) -> DataFrame:
    """One row per key: the first by ``order`` ((column, ascending) pairs, NULLs last).

    The remaining columns, in order, break any remaining tie, so the survivor
    is deterministic and rows equal in all columns count once.  NULL keys form
    one group.  Column order is kept.
    """
    keys = list(keys)
    if not [c for c in df.columns if c not in keys]:
        return df.select(*keys).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_order(df, keys, order)))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")


def latest_per_key(df: DataFrame, keys: Iterable[str], time_column: str) -> DataFrame:
    """One row per key with the latest ``time_column``; NULL times only when all are NULL."""
    return first_per_key(df, keys, [(time_column, False)])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal, NULL equal to NULL)."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Iterable[str], order: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """Keep one row per key; with an ``order`` the first by that order, else a deterministic one."""
    return first_per_key(df, keys, order)
