"""Raw click-to-item joins of every type, and the enrichment around the load's join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventprep.jobs.tables import TableFolder
from eventprep.operators.joins import join_on_key, join_repeated_keys
from eventprep.plans import enrich as plans
from eventprep.plans.cleanse import cleanse
from eventprep.sources.tables import SnapshotTable
from eventprep.sources.files import write_files
from eventprep.spec import CLICKS, ITEMS, STAGING_SCHEMA
from eventprep.workspace import new_run_dir


def _raw_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    tables = TableFolder(tables_dir)
    return join_repeated_keys(tables.click_log(spark), tables.item_feed(spark), "item_id", how)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks joined to raw items on the stored item id, matched pairs only."""
    return _raw_join(spark, tables_dir, "inner")


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks joined to raw items, keeping every click."""
    return _raw_join(spark, tables_dir, "left")


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks joined to raw items, keeping every item."""
    return _raw_join(spark, tables_dir, "right")


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks joined to raw items, keeping every click and every item."""
    return _raw_join(spark, tables_dir, "full")


def join_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks whose item id appears in the raw item file."""
    return _raw_join(spark, tables_dir, "semi")


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks whose item id appears nowhere in the raw item file."""
    return _raw_join(spark, tables_dir, "anti")


def enrich_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch load's core: cleanse both feeds, quarantine rejects, join, replace staging.

    Rejected rows go to separate click and item quarantine folders (ORC).  The
    cleansed catalogue is written once and broadcast if it turns out small, otherwise
    joined so that a best-selling item is split across tasks.  The joined rows
    replace a staging snapshot table, all under a fresh run folder; the
    staging table is returned.
    """
    tables = TableFolder(tables_dir)
    clicks = cleanse(tables.click_log(spark), CLICKS)
    items = cleanse(tables.item_feed(spark), ITEMS)
    run = new_run_dir(spark, "enrich")
    write_files(clicks.rejected, f"{run}/quarantine/clicks", "orc", "append")
    write_files(items.rejected, f"{run}/quarantine/items", "orc", "append")
    staging = SnapshotTable(f"{run}/staging", STAGING_SCHEMA)
    staging.replace(spark, plans.enrich_via_snapshot(spark, clicks.result, items.result, f"{run}/catalogue"))
    return staging.read(spark)


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed clicks whose item is missing from the cleansed catalogue.

    The catalogue is written once first (broadcast if it turns out small), so a
    best-selling item's clicks can be split across tasks.
    """
    tables = TableFolder(tables_dir)
    clicks = cleanse(tables.click_log(spark), CLICKS).result
    items = cleanse(tables.item_feed(spark), ITEMS).result
    catalogue = plans.catalogue_snapshot(spark, items, f"{new_run_dir(spark, 'orphans')}/catalogue")
    return join_on_key(clicks, catalogue, "item_id", "anti")


def unclicked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed catalogue items that no cleansed click names."""
    tables = TableFolder(tables_dir)
    clicks = cleanse(tables.click_log(spark), CLICKS).result
    items = cleanse(tables.item_feed(spark), ITEMS).result
    return plans.unclicked_items(items, clicks)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleansing stage of the batch load, per dataset."""
    tables = TableFolder(tables_dir)
    clicks = cleanse(tables.click_log(spark), CLICKS)
    items = cleanse(tables.item_feed(spark), ITEMS)
    catalogue = f"{new_run_dir(spark, 'stage-counts')}/catalogue"
    return plans.stage_counts(clicks, items, plans.enrich_via_snapshot(spark, clicks.result, items.result, catalogue))
