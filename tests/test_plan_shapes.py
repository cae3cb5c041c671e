"""Physical plans: built-in expressions only, pruned scans, map-side combining."""

import re

import pytest

from eventprep.jobs import checks, cleansing, joins, messages, reports
from eventprep.jobs.tables import TableFolder
from eventprep.plans.cleanse import cleanse
from eventprep.plans.enrich import enrich
from eventprep.spec import CLICKS, ITEMS

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonMapInArrow", "PandasWithState")

# Jobs that only build a DataFrame (no writes while building).
PURE_JOBS = [
    (module, name)
    for module in (cleansing, joins, checks, reports, messages)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name
    not in (
        "enrich_clicks",
        "orphan_clicks",
        "stage_counts",
        "quarantine_clicks",
        "quarantine_items",
        "quarantine_reconcile",
        "publish_clicks",
        "publish_items",
    )
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", PURE_JOBS, ids=[n for _, n in PURE_JOBS])
def test_no_python_in_batch_plans(spark, sf001, module, name):
    plan = physical(getattr(module, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def read_schema(plan: str) -> list[str]:
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert found, plan
    return [f.split(":")[0] for f in found[0].split(",")]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(reports.clicks_by_department_day(spark, sf001))
    assert sorted(read_schema(plan)) == ["department_name", "event_timestamp", "visitor_id"]
    plan = physical(messages.malformed_click_messages(spark, sf001))
    assert sorted(read_schema(plan)) == ["msg_offset", "value"]


def test_flagship_join_can_broadcast_the_catalogue(spark, sf001):
    tables = TableFolder(sf001)
    df = enrich(cleanse(tables.click_log(spark), CLICKS).result, cleanse(tables.item_feed(spark), ITEMS).result)
    df.count()
    assert "BroadcastHashJoin" in physical(df)


def test_flagship_join_does_not_force_a_broadcast(spark, sf001):
    tables = TableFolder(sf001)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = enrich(cleanse(tables.click_log(spark), CLICKS).result, cleanse(tables.item_feed(spark), ITEMS).result)
        df.count()
        plan = physical(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_a_best_selling_item_is_split_when_the_catalogue_is_not_broadcast(spark, scratch):
    from pyspark.sql import functions as F

    from eventprep.plans.enrich import enrich_via_snapshot

    # Made-up clicks: a third of them name item S17.
    clicks = spark.range(30000).select(
        F.col("id").cast("string").alias("id"),
        F.lit("03/01/2026 1:00").alias("event_timestamp"),
        F.lit("web").alias("device_type"),
        F.concat(F.lit("K"), F.col("id").cast("string")).alias("session_id"),
        F.lit("V1").alias("visitor_id"),
        F.when(F.col("id") % 3 == 0, F.lit("S17")).otherwise(F.concat(F.lit("P"), (F.col("id") % 200).cast("string"))).alias("item_id"),
        F.lit("direct").alias("redirection_source"),
    )
    items = spark.range(201).select(
        F.when(F.col("id") == 200, F.lit("S17")).otherwise(F.concat(F.lit("P"), F.col("id").cast("string"))).alias("item_id"),
        F.lit("12").alias("item_price"),
        F.lit("T1").alias("product_type"),
        F.lit("Toys").alias("department_name"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = enrich_via_snapshot(
            spark, cleanse(clicks, CLICKS).result, cleanse(items, ITEMS).result, f"{scratch}/catalogue"
        )
        assert len(df.collect()) == 30000
        plan = physical(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
