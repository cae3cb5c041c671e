"""Every job over the test tables against its reference SQL, and the approximate jobs against exact figures."""

import pytest
from pyspark.sql import functions as F

from eventprep.jobs import cleansing, joins, messages, reference_sql_statements, reports
STATEMENTS = reference_sql_statements()


def test_lossless_messages_are_unique_per_distinct_row(spark, sf001):
    values = cleansing.pack_fields_lossless(spark, sf001)
    clicks = spark.read.parquet(f"{sf001}/click_log.parquet")
    assert values.count() == clicks.count()
    assert values.distinct().count() == clicks.distinct().count()
    assert cleansing.message_roundtrip(spark, sf001).count() == 0


def test_distinct_visitors_estimate_is_within_bounds(spark, sf001):
    est = reports.distinct_visitors_per_item_approx(spark, sf001)
    prod = spark.read.parquet(f"{sf001}/prod_clicks.parquet")
    exact = prod.groupBy("item_id").agg(F.count_distinct("visitor_id").alias("exact"))
    both = exact.join(est, ["item_id"], "full").collect()
    assert len(both) == prod.select("item_id").distinct().count() == est.count()
    errors = [abs(r.visitors - r.exact) / r.exact if r.exact else float(r.visitors != 0) for r in both]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_are_prices_at_the_right_rank(spark, sf001):
    got = {r.department_name: r for r in reports.price_quantiles_approx(spark, sf001).collect()}
    prices = {}
    for r in spark.read.parquet(f"{sf001}/prod_clicks.parquet").where("item_price IS NOT NULL").collect():
        prices.setdefault(r.department_name, []).append(r.item_price)
    assert set(got) == set(prices)
    for dept, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, got[dept].median_price), (0.9, got[dept].p90_price)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (dept, value)
            assert min(abs(r - q * n) for r in ranks) <= slack + 1


SESSION_SENSITIVE = ["parse_timestamps", "cast_columns", "clean_clicks", "clean_items", "enrich_clicks", "unpack_fields", "click_publish_lag"]
