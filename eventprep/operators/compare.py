"""Table comparison: set difference and bag difference in one shuffle.

Both sides are tagged, unioned and grouped on every column, so the comparison
costs a single aggregation (partially combined map-side) rather than two
anti-joins.  NULLs compare equal, as in ``EXCEPT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _aligned(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def table_diff(
    left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right", side: str = "side"
) -> DataFrame:
    """Distinct rows present on one side only, with ``side`` naming where (set semantics)."""
    cols = left.columns
    both = _aligned(left, cols).withColumn("__l", F.lit(1)).withColumn("__r", F.lit(0)).unionByName(
        _aligned(right, cols).withColumn("__l", F.lit(0)).withColumn("__r", F.lit(1))
    )
    g = both.groupBy(*cols).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return g.where(F.col("__l") != F.col("__r")).select(
        F.when(F.col("__l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias(side), *cols
    )


# Copies of one row generated per chunk when a bag difference repeats a row.
REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, count: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (dropping the count column), never as one huge array.

    Copies are generated in two levels -- chunk numbers, then at most
    ``chunk`` copies per chunk -- and the chunk rows are spread over tasks
    first, so a row repeated billions of times is neither held in one array
    nor written by one task.
    """
    n = F.col(count).cast("long")
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    ).repartition("__chunk", *df.columns)
    in_chunk = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)
    copies = chunks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    return copies.drop("__chunk", "__copy", count)


def bag_diff(
    left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right", side: str = "side"
) -> DataFrame:
    """Rows whose multiplicity differs, repeated by the surplus, with ``side`` naming where."""
    cols = left.columns
    both = _aligned(left, cols).withColumn("__w", F.lit(1)).unionByName(
        _aligned(right, cols).withColumn("__w", F.lit(-1))
    )
    g = both.groupBy(*cols).agg(F.sum("__w").alias("__w")).where(F.col("__w") != 0)
    surplus = g.select(
        F.when(F.col("__w") > 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias(side),
        *cols,
        F.abs(F.col("__w")).alias("__n"),
    )
    return repeat_rows(surplus, "__n")


def key_changes(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """What replacing ``old`` with ``new`` does to each key, summarised per kind of change.

    A key is ``added`` (only in ``new``), ``removed`` (only in ``old``),
    ``unchanged`` (in both, every row equal in all columns) or ``changed``.
    Output: ``change``, ``keys`` and ``new_rows`` (rows of ``new`` behind those
    keys).  One keyed aggregation over both tables, no join: a key's rows are
    all equal exactly when the smallest and largest whole row coincide.
    """
    cols = new.columns
    row = F.struct(*[F.col(c) for c in cols])
    both = new.select(*cols).withColumn("__new", F.lit(1)).unionByName(
        old.select(*cols).withColumn("__new", F.lit(0))
    )
    per_key = both.groupBy(*keys).agg(
        F.sum("__new").alias("__n_new"),
        F.count(F.lit(1)).alias("__n"),
        (F.min(row) == F.max(row)).alias("__same"),
    )
    change = (
        F.when(F.col("__n_new") == F.col("__n"), F.lit("added"))
        .when(F.col("__n_new") == 0, F.lit("removed"))
        .when(F.col("__same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return (
        per_key.groupBy(change.alias("change"))
        .agg(F.count(F.lit(1)).alias("keys"), F.sum("__n_new").cast("bigint").alias("new_rows"))
    )
