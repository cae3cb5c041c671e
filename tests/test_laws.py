"""Laws of the cleansing chain, checked on generated click and item rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventprep.operators import cleanse as ops
from eventprep.operators.joins import join_on_key
from eventprep.plans.cleanse import cleanse
from eventprep.plans.enrich import enrich, orphan_clicks
from eventprep.spec import CLICKS, ITEMS

# Generated values for the test, drawn from small pools so keys repeat, with
# the awkward cases: null markers, blanks, tabs, padding and mixed case.
KEYS = st.sampled_from(["k1", "K1", " k2 ", "K2", "k3", "null", "Null", "NULL", "ANNULLED", "", "  ", "\t", None])
ITEM_IDS = st.sampled_from(["p1", "P1 ", "P2", "p3", "null", "", None, "\t"])
TIMES = st.sampled_from(["03/01/2026 1:00", " 03/01/2026 0:30", "3/01/2026 1:00", "n/a", "", None, "03/02/2026 23:59"])
IDS = st.sampled_from(["1", "2", "10", " 3", "", None])
LABELS = st.sampled_from(["Web", " web", "iOS", "ANDROID ", None])
PRICES = st.sampled_from(["12", " 12.5", "1,250", "n/a", "", None, "-3"])

CLICK_ROW = st.tuples(IDS, TIMES, LABELS, KEYS, KEYS, ITEM_IDS, LABELS)
ITEM_ROW = st.tuples(ITEM_IDS, PRICES, st.sampled_from(["A1", "b2", None]), LABELS)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def vary(value, i):
    """Change case and outer spaces of a value (NULL stays NULL)."""
    if value is None:
        return None
    v = value.lower() if i % 2 else value.upper()
    return (" " * (i % 3)) + v + (" " * (i % 2))


@SETTINGS
@given(clicks=st.lists(CLICK_ROW, min_size=1, max_size=20), items=st.lists(ITEM_ROW, min_size=1, max_size=10))
def test_join_laws(spark, clicks, items):
    c = spark.createDataFrame(clicks, CLICKS.raw_schema)
    i = spark.createDataFrame(items, ITEMS.raw_schema)
    semi, anti = join_on_key(c, i, "item_id", "semi"), join_on_key(c, i, "item_id", "anti")
    assert sorted(rows(semi) + rows(anti), key=repr) == rows(c)
    cc, ci = cleanse(c, CLICKS).result, cleanse(i, ITEMS).result
    joined, orphans = enrich(cc, ci), orphan_clicks(cc, ci)
    assert joined.count() + orphans.count() == cc.count()
    assert ci.groupBy("item_id").count().where("count > 1").count() == 0


@SETTINGS
@given(data=st.lists(CLICK_ROW, min_size=1, max_size=20))
def test_normalising_steps_are_idempotent(spark, data):
    df = spark.createDataFrame(data, CLICKS.raw_schema)
    for step in (ops.upper_columns, ops.trim_columns, lambda d: ops.lower_columns(d, ["device_type"])):
        once = step(df)
        assert rows(step(once)) == rows(once)
    flagged = ops.flag_null_keys(df, CLICKS.key_columns)
    assert flagged.where(F.col("null_flag").isNull()).count() == 0
