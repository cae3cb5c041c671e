"""Rebuild a range of click days from the raw files and replace only those days in production."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.functions.keys import null_key_condition
from eventprep.functions.text import utc_date
from eventprep.plans.cleanse import cleanse
from eventprep.plans.enrich import enrich_via_snapshot
from eventprep.sources.tables import SnapshotTable
from eventprep.spec import CLICKS, ITEMS, STAGING, STAGING_COLUMNS
from eventprep.workspace import new_run_dir

#: Clicks whose survivor is decided by every column, so that a reload gives the same rows each time.
_DECIDED = dataclasses.replace(
    CLICKS,
    survivor_order=tuple((c, True) for c in ("event_timestamp", "id", "visitor_id", "device_type", "redirection_source")),
)


def click_day(column: str = "event_timestamp") -> Column:
    """The UTC day of a click as text; NULL times have none."""
    return utc_date(column).cast("string")


def write_by_day(spark: SparkSession, production: SnapshotTable, df: DataFrame) -> None:
    """Replace production whole, in one part for each click day, so that days can be reloaded later."""
    production.replace_parts(spark, df, click_day())


def reload_days(spark: SparkSession, raw_clicks: DataFrame, raw_items: DataFrame, production: SnapshotTable, first: dt.date, last: dt.date) -> list[str]:
    """Replace the days from ``first`` to ``last`` in production; returns the parts that were rewritten.

    Both files are cleansed and joined whole, since an earlier click decides whether a
    later one counts.  Rows failing the gate's null-key test are left out.  Production
    rows of other days stay, unless a reloaded row has their session and item; only the
    days that hold such rows are rewritten besides the reloaded ones.  The change is one
    atomic switch, and reloading twice gives the same table as once.
    """
    seen = production.version(spark)
    clicks, items = cleanse(raw_clicks, _DECIDED).result, cleanse(raw_items, ITEMS).result
    run = new_run_dir(spark, "reload")
    fresh = enrich_via_snapshot(spark, clicks, items, f"{run}/items")
    inside = F.coalesce(utc_date("event_timestamp").between(F.lit(first), F.lit(last)), F.lit(False))
    reloaded = SnapshotTable(f"{run}/rows", production.schema)
    reloaded.replace(spark, fresh.where(inside & ~null_key_condition(list(STAGING.gate_columns))))
    new = reloaded.read(spark)

    others = production.read(spark).where(~inside)
    keys = new.select(*STAGING.dedup_keys)
    superseded = others.join(keys, list(STAGING.dedup_keys), "left_semi").select(F.coalesce(click_day(), F.lit("none")).alias("day"))
    range_days = [(first + dt.timedelta(days=n)).isoformat() for n in range((last - first).days + 1)]
    # One value for each day that changes, however many clicks it has.
    touched = sorted({r.day for r in superseded.distinct().toLocalIterator()} | set(range_days))
    kept = others.where(F.coalesce(click_day(), F.lit("none")).isin(touched)).join(keys, list(STAGING.dedup_keys), "left_anti")
    production.replace_parts(spark, kept.select(*STAGING_COLUMNS).unionByName(new.select(*STAGING_COLUMNS)), click_day(), touched, version=seen)
    return touched
