"""Single-key equi-joins in the staging column layout.

Join strategy is left to Spark: with adaptive execution on, a side that turns
out small at run time is broadcast, and a skewed key partition (a best-selling
item) is split across tasks.  Pass ``broadcast_right=True`` only when the right
side has a known size bound.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventprep.workspace import new_run_dir

#: Pairs of rows that one task should form where both sides repeat a key.
PAIRS_PER_TASK = 1 << 22

JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "right": "right",
    "full": "full",
    "semi": "left_semi",
    "anti": "left_anti",
}


def join_on_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Join on one column with ``USING`` semantics: the key appears once, first.

    For ``inner``/``left``/``right``/``full`` the output is the key, the left's
    other columns, then the right's other columns; NULL keys never match.  For
    a ``right`` join the key comes from the right, for ``full`` from whichever
    side has it.  ``semi`` and ``anti`` return the left's rows unchanged.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {sorted(JOIN_TYPES)}, not {how!r}")
    other = F.broadcast(right) if broadcast_right else right
    spark_how = JOIN_TYPES[how]
    if spark_how in ("left_semi", "left_anti"):
        return left.join(other.select(key), on=[key], how=spark_how).select(*left.columns)
    left_rest = [c for c in left.columns if c != key]
    right_rest = [c for c in right.columns if c != key]
    if spark_how in ("right", "full"):
        return _keeping_right(left, other, key, left_rest, right_rest, "inner" if spark_how == "right" else "left")
    joined = left.join(other, on=[key], how=spark_how)
    return joined.select(key, *left_rest, *right_rest)


def _keeping_right(
    left: DataFrame, right: DataFrame, key: str, left_rest: list[str], right_rest: list[str], how: str
) -> DataFrame:
    """Right or full outer join: an inner or left join plus the right rows whose key no left row has.

    Adaptive execution can split a hot key of the left side in inner and left
    joins, but not in right and full ones.  Unmatched right rows are found
    against the left's distinct keys, which cannot be skewed.
    """
    matched = left.join(right, on=[key], how=how).select(key, *left_rest, *right_rest)
    left_keys = left.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = right.join(left_keys, on=[key], how="left_anti")
    types = {f.name: f.dataType for f in left.schema.fields}
    return matched.unionByName(
        unmatched.select(key, *[F.lit(None).cast(types[c]).alias(c) for c in left_rest], *right_rest)
    )


def join_repeated_keys(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", pairs: int = PAIRS_PER_TASK
) -> DataFrame:
    """:func:`join_on_key` for sides that may both repeat a key, such as raw files full of blank ids.

    A key that ``n`` left and ``m`` right rows hold gives ``n * m`` rows, which few bytes of input
    don't show and one task would have to write. Keys are counted first. The rows of those with
    more than ``pairs`` pairs are cut into slices on both sides, and any two slices meet
    in a task of their own.
    """
    if how in ("semi", "anti"):
        return join_on_key(left, right, key, how)
    spark, side = left.sparkSession, isqrt(pairs)

    def slices(own: str, other: str) -> Column:
        return F.ceil(F.col(own) * F.least(F.col(other), F.lit(side)) / pairs)

    count = lambda df, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    counted = count(left, "__n").join(count(right, "__m"), key).withColumn("__pairs", F.col("__n") * F.col("__m"))
    counted = counted.where(F.col("__pairs") > pairs)
    counted = counted.select(key, "__pairs", slices("__n", "__m").alias("__lefts"), slices("__m", "__n").alias("__rights"))
    folder = new_run_dir(spark, "frequent-keys")
    counted.write.parquet(folder)
    frequent = spark.read.schema(counted.schema).parquet(folder)
    total = frequent.agg(F.sum("__pairs")).first()[0]
    if not total:
        return join_on_key(left, right, key, how)

    def sliced(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows of frequent keys in their slice, once for each slice of the other side."""
        number = F.pmod(F.xxhash64(*df.columns), F.col(f"{own}s")).alias(own)
        repeats = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        return df.join(frequent, key).select(*df.columns, number, repeats).repartition(tasks, key, "__left", "__right")

    tasks = -(-total // pairs)
    met = sliced(left, "__left", "__right").join(sliced(right, "__right", "__left"), [key, "__left", "__right"])
    others = [df.join(frequent.select(key), key, "left_anti") for df in (left, right)]
    # Rows of frequent keys all have a match, so an inner join serves every type.
    rest = join_on_key(*others, key, how)
    return rest.unionByName(met.select(*rest.columns))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner", buckets: int = 8, salt_by: list[str] | None = None
) -> DataFrame:
    """:func:`join_on_key` with a hot key's left rows spread over ``buckets`` partitions.

    Each left row gets a salt from a hash of ``salt_by`` (default: all its
    columns) and each right row is repeated once per salt, so a key holding a
    large share of the left side is joined by ``buckets`` tasks instead of one.
    Meant for streaming joins, where adaptive skew handling does not apply;
    the right side should be the smaller one.  Only ``inner`` and ``left``
    joins keep their meaning.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join keeps its meaning only for 'inner' and 'left' joins")
    if buckets <= 1:
        return join_on_key(left, right, key, how)
    salt_cols = [F.col(c) for c in (salt_by or left.columns)]
    salted_left = left.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int"))
    salted_right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    joined = salted_left.join(salted_right, on=[key, "__salt"], how=how)
    left_rest = [c for c in left.columns if c != key]
    right_rest = [c for c in right.columns if c != key]
    return joined.select(key, *left_rest, *right_rest)
