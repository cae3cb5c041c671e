"""Join cleansed clicks to cleansed items, and the views around that join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.functions.keys import null_key_condition
from eventprep.operators.joins import join_on_key
from eventprep.plans.cleanse import Cleansed
from eventprep.sources.tables import SnapshotTable
from eventprep.spec import CLICKS, ITEMS, STAGING_COLUMNS


def enrich(clicks: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join on item_id in staging column order; unmatched clicks and items drop out."""
    return join_on_key(clicks, items, "item_id", "inner").select(*STAGING_COLUMNS)


def catalogue_snapshot(spark: SparkSession, items: DataFrame, folder: str) -> DataFrame:
    """Write the cleansed catalogue once under ``folder`` and read it back.

    Read back from files, the catalogue reaches a join through its own
    shuffle rather than its dedup's partitioning, so adaptive execution may
    split a best-selling item's partition on the click side, or broadcast a
    catalogue that turns out small.
    """
    snapshot = SnapshotTable(folder, items.schema)
    snapshot.replace(spark, items)
    return snapshot.read(spark)


def enrich_via_snapshot(spark: SparkSession, clicks: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """:func:`enrich` against a written catalogue, which adaptive execution may broadcast or split."""
    return enrich(clicks, catalogue_snapshot(spark, items, folder))


def orphan_clicks(clicks: DataFrame, items: DataFrame) -> DataFrame:
    """Cleansed clicks whose item is not in the cleansed catalogue."""
    return join_on_key(clicks, items, "item_id", "anti")


def unclicked_items(items: DataFrame, clicks: DataFrame) -> DataFrame:
    """Cleansed items that no cleansed click names.

    Clicks are reduced to their distinct item ids first (combined map-side),
    so a best-selling item costs one row per task, not all its clicks.
    """
    return join_on_key(items, clicks.select("item_id").distinct(), "item_id", "anti")


def stage_counts(clicks: Cleansed, items: Cleansed, joined: DataFrame) -> DataFrame:
    """Rows surviving each stage, per dataset: raw, valid_keys, deduplicated, joined.

    ``joined`` is the enrichment of ``clicks.result`` with ``items.result``.

    Raw and valid-key counts of a dataset come from one aggregation over its
    normalised rows, so each raw input is scanned once for both.
    """

    def entry(dataset: str, stage: str, rows: Column) -> Column:
        return F.struct(F.lit(dataset).alias("dataset"), F.lit(stage).alias("stage"), rows.alias("rows"))

    def scanned(c: Cleansed, dataset: str, keys: tuple[str, ...]) -> DataFrame:
        counts = c.normalised.agg(
            F.count(F.lit(1)).alias("raw"), F.count_if(~null_key_condition(list(keys))).alias("valid")
        )
        return counts.select(
            F.inline(F.array(entry(dataset, "raw", F.col("raw")), entry(dataset, "valid_keys", F.col("valid"))))
        )

    def counted(df: DataFrame, dataset: str, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(stage).alias("stage"), "rows"
        )

    parts = [
        scanned(clicks, "clicks", CLICKS.key_columns),
        counted(clicks.deduplicated, "clicks", "deduplicated"),
        counted(joined, "clicks", "joined"),
        scanned(items, "items", ITEMS.key_columns),
        counted(items.deduplicated, "items", "deduplicated"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
