"""Cleansing chain, gate and promotion, snapshot tables and JDBC tables."""

import datetime as dt
import os

import pytest

from eventprep.errors import EmptyInputError, MissingInputError
from eventprep.functions.parse import parse_timestamp
from eventprep.operators.merge import upsert_by_key
from eventprep.plans.cleanse import cleanse
from eventprep.plans.enrich import enrich, orphan_clicks, unclicked_items
from eventprep.sources.files import read_declared
from eventprep.spec import CLICKS, ITEMS, STAGING_SCHEMA

UTC = dt.timezone.utc

# Made-up catalogue rows shaped like a raw item file: three without a usable
# id, two exact repeats, padding and mixed case.
ITEM_ROWS = [
    ("P100", "12", "Z319", "Cameras & Optics"),
    ("P101", "16.5", "Q834", " OFFICE SUPPLIES"),
    (None, "8", "A100", "Toys"),
    ("P102", "n/a", "B200", "Pet Care"),
    ("", "9", "C300", "Toys"),
    ("P103", "1,250", "D400", "Luggage"),
    ("P100", "12", "Z319", "Cameras & Optics"),
    ("null", "3", "E500", "Garden"),
    ("p104 ", "40", "F600", "garden & patio"),
    ("P105", " 7 ", "G700", "Grocery"),
    ("P101", "16.5", "Q834", " OFFICE SUPPLIES"),
]

# Made-up clicks: repeated keys, keys differing only in case or padding,
# unreadable and tied times, a tab key (kept) and null markers (rejected).
CLICK_ROWS = [
    ("1", "03/01/2026 1:00", "Web", "K000001", "V0001", "P100", "Direct"),
    ("2", "03/01/2026 0:30", " web", " k000001 ", "V0001", "p100", "DIRECT"),
    ("3", "n/a", "iOS", "K000001", "V0001", "P100", "Direct"),
    ("4", "03/02/2026 9:00", "android", "K000002", "V0002", "P104", "Email"),
    ("0", "03/02/2026 9:00", "android", "K000002", "V0002", "P104", "Email"),
    ("5", "03/02/2026 9:00", "android", "\t", "V0003", "P101", "Email"),
    ("6", "03/02/2026 9:00", "android", "Null", "V0003", "P101", "Email"),
    ("7", "03/02/2026 9:00", "android", "K000009", "V0003", "ANNULLED", "Email"),
    ("8", "03/03/2026 10:10", "Web", "K000003", "V0004", "Q999", "Social"),
    (None, "03/03/2026 10:10", "Web", "K000004", "V0005", "P105", "Social"),
]


@pytest.fixture()
def raw(spark):
    items = spark.createDataFrame(ITEM_ROWS, ITEMS.raw_schema)
    clicks = spark.createDataFrame(CLICK_ROWS, CLICKS.raw_schema)
    return clicks, items


def test_item_cleansing(spark, raw):
    _, items = raw
    c = cleanse(items, ITEMS)
    assert c.rejected.count() == 3
    assert c.normalised.count() == c.valid.count() + c.rejected.count()
    out = {r.item_id: (r.item_price, r.product_type, r.department_name) for r in c.result.collect()}
    assert out == {
        "P100": (12.0, "Z319", "cameras & optics"),
        "P101": (16.5, "Q834", "office supplies"),
        "P102": (None, "B200", "pet care"),
        "P103": (None, "D400", "luggage"),
        "P104": (40.0, "F600", "garden & patio"),
        "P105": (7.0, "G700", "grocery"),
    }


def test_click_cleansing_and_enrichment(spark, raw):
    clicks, items = raw
    c = cleanse(clicks, CLICKS)
    i = cleanse(items, ITEMS)
    out = {(r.session_id, r.item_id): r for r in c.result.collect()}
    assert set(out) == {("K000001", "P100"), ("K000002", "P104"), ("\t", "P101"), ("K000003", "Q999"), ("K000004", "P105")}
    assert out[("K000001", "P100")].id == "2"
    assert out[("K000001", "P100")].device_type == "web"
    assert out[("K000002", "P104")].id == "0"
    assert c.rejected.count() == 2
    joined = enrich(c.result, i.result)
    assert joined.schema == STAGING_SCHEMA
    assert joined.count() == 4
    assert [r.item_id for r in orphan_clicks(c.result, i.result).collect()] == ["Q999"]
    assert sorted(r.item_id for r in unclicked_items(i.result, c.result).collect()) == ["P102", "P103"]


def test_read_declared_fails_on_missing_and_empty(spark, scratch):
    with pytest.raises(MissingInputError):
        read_declared(spark, f"{scratch}/nope.parquet", ITEMS.raw_schema)
    spark.createDataFrame([], ITEMS.raw_schema).write.parquet(f"{scratch}/empty")
    with pytest.raises(EmptyInputError):
        read_declared(spark, f"{scratch}/empty", ITEMS.raw_schema)
    with open(f"{scratch}/items.csv", "w") as fh:
        fh.write("item_id,item_price,product_type,department_name\n")
    with pytest.raises(EmptyInputError):
        read_declared(spark, f"{scratch}/items.csv", ITEMS.raw_schema, "csv")
    with open(f"{scratch}/items2.csv", "w") as fh:
        fh.write("item_id,item_price,product_type,department_name\nP1,12,A1,Toys & Games\n,3,,\n")
    rows = read_declared(spark, f"{scratch}/items2.csv", ITEMS.raw_schema, "csv").collect()
    assert [tuple(r) for r in rows] == [("P1", "12", "A1", "Toys & Games"), (None, "3", None, None)]


def staging(spark, rows):
    """Made-up staging rows for the tests: (item_id, id, session_id, visitor_id) -> ten columns."""
    full = [(i, c, dt.datetime(2026, 3, 1, tzinfo=UTC), "web", s, v, "direct", 1.0, "P", "d") for i, c, s, v in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_csv_columns_are_matched_by_name(spark, scratch):
    schema = "a string, b int"
    spark.createDataFrame([(1, "x", "y")], "b int, other string, a string").write.option("header", True).csv(f"{scratch}/csv")
    declared = spark.createDataFrame([], schema).schema
    assert [tuple(r) for r in read_declared(spark, f"{scratch}/csv", declared, "csv").collect()] == [("y", 1)]
    with pytest.raises(MissingInputError):
        read_declared(spark, f"{scratch}/csv", spark.createDataFrame([], "a string, c int").schema, "csv")


def test_merging_twice_keeps_null_keys_once(spark):
    target = spark.createDataFrame([(None, 1), ("k", 2)], "key string, n int")
    changes = spark.createDataFrame([(None, 3)], "key string, n int")
    once = upsert_by_key(target, changes, ["key"])
    assert sorted(r.n for r in upsert_by_key(once, changes, ["key"]).collect()) == sorted(r.n for r in once.collect()) == [2, 3]


def test_a_time_with_a_line_break_is_unreadable(spark):
    df = spark.createDataFrame([("03/01/2026 1:00\n",), ("03/01/2026 1:00",)], "t string")
    assert [r.t is None for r in df.select(parse_timestamp("t", "MM/dd/yyyy H:mm").alias("t")).collect()] == [True, False]


def test_csv_files_with_different_column_orders_are_read_together(spark, scratch):
    from eventprep.sources.files import load_deliveries

    schema = spark.createDataFrame([], "a string, b string").schema
    os.makedirs(f"{scratch}/csv dir")
    # Made-up deliveries: quotes, commas, line breaks and outer spaces inside values.
    texts = {"1.csv": 'a,b\n" x, ""y"" ",\n"two\nlines", z \n', "2.csv": '﻿note,b,a\nn,"",last\n', "3.csv": "b,a\n"}
    for name, text in texts.items():
        with open(f"{scratch}/csv dir/{name}", "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    rows = load_deliveries(spark, f"{scratch}/csv dir", schema).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(' x, "y" ', None), ("two\nlines", " z "), ("last", None)], key=repr)
    with open(f"{scratch}/csv dir/4.csv", "w") as fh:
        fh.write("a,c\n1,2\n")
    with pytest.raises(MissingInputError, match="4.csv lacks"):
        load_deliveries(spark, f"{scratch}/csv dir", schema)
    with pytest.raises(MissingInputError):
        load_deliveries(spark, f"{scratch}/nowhere", schema)


def test_also_clicked_items_count_sessions_once(spark):
    from eventprep.operators.reports import also_clicked

    clicks = [("s1", i) for i in "abcb"] + [("s2", i) for i in "ab"] + [("s3", "z"), ("s4", None), (None, "a")]
    rows = also_clicked(spark.createDataFrame(clicks, "session_id string, item_id string"), 1).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 1)]
