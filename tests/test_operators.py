"""Operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventprep.jobs import joins
from eventprep.operators import cleanse as ops
from eventprep.operators import reports
from eventprep.operators.compare import bag_diff, table_diff
from eventprep.operators.dedup import dedup_rows, first_per_key, latest_per_key
from eventprep.operators.joins import join_on_key, join_repeated_keys
from eventprep.operators.merge import upsert_by_key
from eventprep.spec import CLICKS, ITEMS, STAGING_SCHEMA

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def staging_rows(spark, rows):
    """Made-up staging rows for the tests: (item_id, id, ts, session_id, visitor_id) -> ten columns."""
    full = [(i, c, t, "web", s, v, "direct", 10.0, "P100", "toys") for i, c, t, s, v in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_first_per_key_orders_nulls_last_and_breaks_ties_by_id(spark):
    df = staging_rows(
        spark,
        [
            ("S17", "5", None, "A1", "V1"),
            ("S17", "3", ts(2), "A1", "V1"),
            ("S17", "2", ts(2), "A1", "V1"),
            ("S17", None, ts(2), "A1", "V1"),
            ("S17", "9", None, "B1", "V1"),
            ("S17", None, None, "B1", "V1"),
            ("X1", "1", ts(1), None, "V1"),
            ("X1", "0", ts(3), None, "V1"),
        ],
    )
    out = {(r.session_id, r.item_id): r.id for r in first_per_key(df, ["session_id", "item_id"], [("event_timestamp", True), ("id", True)]).collect()}
    assert out == {("A1", "S17"): "2", ("B1", "S17"): "9", (None, "X1"): "1"}


def test_latest_per_key(spark):
    df = staging_rows(spark, [("S17", "1", ts(1), "A", "V"), ("S17", "2", ts(5), "A", "V"), ("S17", "3", None, "A", "V"), ("S9", "4", None, "A", "V")])
    out = {r.item_id: (r.id, r.event_timestamp) for r in latest_per_key(df, ["session_id", "item_id"], "event_timestamp").collect()}
    assert out["S17"][0] == "2"
    assert out["S9"] == ("4", None)


def test_descending_order_on_text(spark):
    df = staging_rows(spark, [("S1", "1", ts(1), "A", "V"), ("S1", "9", ts(1), "A", "V"), ("S1", None, ts(1), "A", "V")])
    assert first_per_key(df, ["session_id"], [("id", False)]).first().id == "9"


def test_dedup_rows_counts_null_rows_once(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), (None, None), (None, None)], "x string, y string")
    assert sorted(dedup_rows(df).collect(), key=repr) == sorted(
        spark.createDataFrame([("a", None), ("A", None), (None, None)], "x string, y string").collect(), key=repr
    )


@pytest.fixture()
def clicks_items(spark):
    clicks = spark.createDataFrame(
        [("1", "S17"), ("2", "S17"), ("3", "s17"), ("4", None), ("5", "X9")], "id string, item_id string"
    )
    items = spark.createDataFrame(
        [("S17", "20"), ("S17", "21"), ("P1", "5"), (None, "7")], "item_id string, item_price string"
    )
    return clicks, items


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [("S17", "1", "20"), ("S17", "1", "21"), ("S17", "2", "20"), ("S17", "2", "21")]),
        (
            "left",
            [("S17", "1", "20"), ("S17", "1", "21"), ("S17", "2", "20"), ("S17", "2", "21"), ("s17", "3", None), (None, "4", None), ("X9", "5", None)],
        ),
        (
            "right",
            [("S17", "1", "20"), ("S17", "1", "21"), ("S17", "2", "20"), ("S17", "2", "21"), ("P1", None, "5"), (None, None, "7")],
        ),
        (
            "full",
            [("S17", "1", "20"), ("S17", "1", "21"), ("S17", "2", "20"), ("S17", "2", "21"), ("s17", "3", None), (None, "4", None), ("X9", "5", None), ("P1", None, "5"), (None, None, "7")],
        ),
    ],
)
def test_join_types(spark, clicks_items, how, expected):
    clicks, items = clicks_items
    out = join_on_key(clicks, items, "item_id", how)
    assert out.columns == ["item_id", "id", "item_price"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)


def test_semi_and_anti_partition_the_left(spark, clicks_items):
    clicks, items = clicks_items
    semi = join_on_key(clicks, items, "item_id", "semi")
    anti = join_on_key(clicks, items, "item_id", "anti")
    assert semi.columns == anti.columns == clicks.columns
    assert sorted(r.id for r in semi.collect()) == ["1", "2"]
    assert sorted(r.id for r in anti.collect()) == ["3", "4", "5"]


def test_join_rejects_unknown_type(spark, clicks_items):
    with pytest.raises(ValueError):
        join_on_key(*clicks_items, "item_id", "cross")


def test_table_diff_is_set_based_and_bag_diff_counts(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("x", None), ("z", 2), ("z", 2)], "k string, v int")
    assert sorted(map(tuple, table_diff(a, b, "a", "b").collect()), key=repr) == sorted(
        [("a", "y", 1), ("b", "z", 2)], key=repr
    )
    assert table_diff(a, a).count() == 0
    bag = sorted(map(tuple, bag_diff(a, b, "a", "b").collect()), key=repr)
    assert bag == sorted([("a", "x", None), ("a", "y", 1), ("b", "z", 2), ("b", "z", 2)], key=repr)


def test_upsert_by_key_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    changes = spark.createDataFrame([("B", 20), ("C", 30)], "k string, v int")
    once = upsert_by_key(target, changes, ["k"])
    twice = upsert_by_key(once, changes, ["k"])
    assert sorted(map(tuple, once.collect())) == [("A", 1), ("B", 20), ("C", 30)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_cleanse_steps_keep_types_and_order(spark):
    df = spark.createDataFrame([(" a ", 1, "Web "), (None, 2, "iOS")], "s string, n int, d string")
    up = ops.upper_columns(ops.trim_columns(df))
    assert up.dtypes == df.dtypes
    assert [tuple(r) for r in up.collect()] == [("A", 1, "WEB"), (None, 2, "IOS")]
    low = ops.lower_columns(up, ["d"])
    assert [r.d for r in low.collect()] == ["web", "ios"]
    casted = ops.cast_columns(spark.createDataFrame([("12",), ("x",)], "p string"), {"p": "double"})
    assert [r.p for r in casted.collect()] == [12.0, None]
    clean, rejected = ops.split_null_keys(spark.createDataFrame([("k",), ("",), (None,)], "key string"), ["key"])
    assert clean.count() == 1 and rejected.count() == 2
    assert rejected.where(~F.col("null_flag")).count() == 0


def test_reports(spark):
    rows = [("S17", str(i), ts(1 + i % 2, 23), "A%d" % (i % 3), "V%d" % (i % 5)) for i in range(30)]
    rows += [("X%d" % i, "x%d" % i, ts(2), "B", "V9") for i in range(12)]
    prod = staging_rows(spark, rows)
    top = reports.top_items(prod, 10).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert top[0].item_id == "S17" and top[0].clicks == 30
    assert [r.item_id for r in top[1:]] == sorted(r.item_id for r in top[1:])
    shares = reports.device_source_mix(prod).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12
    summary = {r.session_id: r for r in reports.session_summary(prod).collect()}
    assert summary["B"].clicks == 12 and summary["B"].items == 12 and summary["B"].clicked_value == 120.0
    days = {(r.department_name, r.day): r.clicks for r in reports.clicks_by_department_day(prod).collect()}
    assert days[("toys", dt.date(2026, 3, 1))] == 15


def test_key_changes(spark):
    from eventprep.operators.compare import key_changes

    old = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x"), ("d", 1, None)], "k string, j int, v string")
    new = spark.createDataFrame(
        [("a", 1, "x"), ("b", 1, "y"), ("c", 1, "x"), ("c", 1, "x"), ("d", 1, None), ("e", 1, "z"), ("b", 1, "x")],
        "k string, j int, v string",
    )
    got = {r.change: (r.keys, r.new_rows) for r in key_changes(new, old, ["k", "j"]).collect()}
    assert got == {"unchanged": (3, 4), "changed": (1, 2), "added": (1, 1)}
    assert {r.change for r in key_changes(old, new, ["k", "j"]).collect()} == {"unchanged", "changed", "removed"}


def test_salted_join_equals_plain_join(spark):
    from eventprep.operators.joins import salted_join

    left = spark.createDataFrame([(f"s{i}", "HOT" if i % 3 else f"k{i}") for i in range(60)] + [("x", None)], "s string, k string")
    right = spark.createDataFrame([("HOT", 1), ("k3", 2), ("k6", 3), ("zz", 4)], "k string, v int")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, join_on_key(left, right, "k", how).collect()), key=repr)
        salted = salted_join(left, right, "k", how, 5, salt_by=["s"])
        assert salted.columns == ["k", "s", "v"]
        assert sorted(map(tuple, salted.collect()), key=repr) == plain
    with pytest.raises(ValueError):
        salted_join(left, right, "k", "full")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_repeated_keys_join_like_others(spark, how):
    keys = ["", "null", None, "A1", *[f"k{i}" for i in range(9)]]
    left = spark.createDataFrame([(k, i % 40) for n, k in enumerate(keys) for i in range(90 // (n + 1))], "k string, a int")
    right = spark.createDataFrame([(k, i % 7) for n, k in enumerate(reversed(keys)) for i in range(5 * n)] + [("zz", 1)], "k string, b int")
    plain, spread = join_on_key(left, right, "k", how), join_repeated_keys(left, right, "k", how, pairs=50)
    assert spread.columns == plain.columns
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


@pytest.mark.parametrize("job", [joins.join_inner, joins.join_full, joins.join_left, joins.join_right])
def test_no_task_joins_all_rows_of_a_repeated_key(spark, scratch, job):
    for name, schema in (("click_log", CLICKS.raw_schema), ("item_feed", ITEMS.raw_schema)):
        columns = [(F.lit("") if c == "item_id" else F.col("id").cast("string")).alias(c) for c in schema.names]
        spark.range(6000).select(*columns).write.parquet(f"{scratch}/{name}.parquet")
    parts = job(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 6000**2 and max(r["count"] for r in parts) < 6000**2 / 2


def test_repeat_rows_in_chunks(spark):
    from eventprep.operators.compare import repeat_rows

    df = spark.createDataFrame([("a", 1), ("b", 10), ("c", 25), ("d", 5)], "k string, n long")
    out = repeat_rows(df, "n", chunk=4)
    assert out.columns == ["k"]
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 1, "b": 10, "c": 25, "d": 5}
