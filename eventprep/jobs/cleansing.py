"""Jobs for the cleansing steps, one step at a time and as whole chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.functions.messages import pack_lossless, pack_plain, unpack_lossless, unpack_plain
from eventprep.functions.parse import parse_decimal, parse_timestamp
from eventprep.jobs.tables import CLICK_MESSAGES, TableFolder
from eventprep.operators import cleanse as ops
from eventprep.operators.compare import bag_diff
from eventprep.operators.dedup import dedup_rows as _dedup_rows
from eventprep.operators.profile import reject_reasons as _reject_reasons
from eventprep.operators.profile import unreadable_values, value_changes
from eventprep.plans.cleanse import cleanse
from eventprep.spec import CLICK_TIME_PATTERN, CLICKS, ITEMS
from eventprep.functions.keys import null_key_condition
from eventprep.sources.files import read_output, write_files
from eventprep.workspace import new_run_dir


#: Labels that the load keeps in lower case.
STAGING_TEXT_LOWER = (*CLICKS.lower_columns, *ITEMS.lower_columns)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click times read with the strict click-time pattern; unreadable text gives NULL."""
    clicks = TableFolder(tables_dir).click_log(spark)
    return ops.parse_timestamps(clicks, "event_timestamp", CLICK_TIME_PATTERN)


def upper_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click column upper-cased."""
    return ops.upper_columns(TableFolder(tables_dir).click_log(spark))


def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click column stripped of leading and trailing spaces."""
    return ops.trim_columns(TableFolder(tables_dir).click_log(spark))


def lower_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device type and traffic source lower-cased, other click columns unchanged."""
    return ops.lower_columns(TableFolder(tables_dir).click_log(spark), CLICKS.lower_columns)


def flag_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks with null_flag: a session or item key is missing or a null marker."""
    return ops.flag_null_keys(TableFolder(tables_dir).click_log(spark), CLICKS.key_columns)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks whose session and item keys pass the null-key test."""
    clean, _ = ops.split_null_keys(TableFolder(tables_dir).click_log(spark), CLICKS.key_columns)
    return clean


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click file without exact repeated rows."""
    return _dedup_rows(TableFolder(tables_dir).click_log(spark))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item prices read as doubles; unreadable prices give NULL."""
    return ops.cast_columns(TableFolder(tables_dir).item_feed(spark), {"item_price": "double"})


def file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw item file read with its declared all-string schema; fails if missing or empty."""
    return TableFolder(tables_dir).item_feed(spark)


def pack_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks plus their plain comma-joined message text."""
    clicks = TableFolder(tables_dir).click_log(spark)
    return clicks.withColumn("value", pack_plain(CLICKS.columns))


def pack_fields_lossless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw click as one lossless comma-separated line."""
    clicks = TableFolder(tables_dir).click_log(spark)
    return clicks.select(pack_lossless(CLICKS.columns).alias("value"))


def unpack_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages split by position into the seven click fields."""
    messages = TableFolder(tables_dir).messages(spark, CLICK_MESSAGES)
    return messages.select(*unpack_plain(F.col("value"), CLICKS.columns))


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag difference between the raw clicks and their lossless encode/decode; empty when exact."""
    clicks = TableFolder(tables_dir).click_log(spark)
    both = clicks.select(F.struct(*CLICKS.columns).alias("input"), pack_lossless(CLICKS.columns).alias("value"))
    both = both.select("input", F.struct(*unpack_lossless(F.col("value"), CLICKS.columns)).alias("decoded"))
    # Rows that decode to themselves cancel out, so only the others are shuffled.
    changed = both.where(~F.col("input").eqNullSafe(F.col("decoded")))
    return bag_diff(changed.select("input.*"), changed.select("decoded.*"), "input", "decoded")


def _quarantine(spark: SparkSession, rejected: DataFrame, label: str) -> DataFrame:
    folder = f"{new_run_dir(spark, 'quarantine')}/{label}"
    write_files(rejected, folder, "orc", "append")
    return spark.read.orc(folder)


def clean_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed clicks: one row per session and item, the earliest click; rejected rows go to quarantine."""
    clicks = cleanse(TableFolder(tables_dir).click_log(spark), CLICKS)
    _quarantine(spark, clicks.rejected, "clicks")
    return clicks.result


def clean_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed catalogue: one row per item; rejected rows go to quarantine."""
    items = cleanse(TableFolder(tables_dir).item_feed(spark), ITEMS)
    _quarantine(spark, items.rejected, "items")
    return items.result


def quarantine_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw clicks rejected for a missing key, written as ORC to the click quarantine and read back."""
    rejected = cleanse(TableFolder(tables_dir).click_log(spark), CLICKS).rejected
    return _quarantine(spark, rejected, "clicks")


def quarantine_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw items rejected for a missing id, written as ORC to the item quarantine and read back."""
    rejected = cleanse(TableFolder(tables_dir).item_feed(spark), ITEMS).rejected
    return _quarantine(spark, rejected, "items")


def staging_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table with every column as normalised text, for consumers that take no other type."""
    return ops.as_text(TableFolder(tables_dir).staged_clicks(spark), STAGING_TEXT_LOWER)


def unreadable_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct click-time texts that cannot be read, with their row counts."""
    clicks = TableFolder(tables_dir).click_log(spark)
    return unreadable_values(clicks, "event_timestamp", parse_timestamp("event_timestamp", CLICK_TIME_PATTERN))


def unreadable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct price texts that cannot be read as numbers, with their row counts."""
    items = TableFolder(tables_dir).item_feed(spark)
    return unreadable_values(items, "item_price", parse_decimal("item_price"))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the null-key test per dataset, key column and kind of defect."""
    tables = TableFolder(tables_dir)
    clicks = ops.normalise(tables.click_log(spark), CLICKS)
    items = ops.normalise(tables.item_feed(spark), ITEMS)
    return _reject_reasons(clicks, "clicks", CLICKS.key_columns).unionByName(
        _reject_reasons(items, "items", ITEMS.key_columns)
    )


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue items listed with two or more distinct prices."""
    items = cleanse(TableFolder(tables_dir).item_feed(spark), ITEMS).valid
    return value_changes(items, "item_id", "item_price", "price")



def quarantine_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: input rows, rows kept by the null-key test, rows read back from the written
    quarantine, and whether kept plus quarantined rows give back the input exactly."""
    tables = TableFolder(tables_dir)
    run = new_run_dir(spark, "reconcile")
    parts = []
    for spec, raw in ((CLICKS, tables.click_log(spark)), (ITEMS, tables.item_feed(spark))):
        c = cleanse(raw, spec)
        folder = f"{run}/quarantine/{spec.name}"
        write_files(c.rejected, folder, "orc", "errorifexists")
        counts = c.normalised.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~null_key_condition(list(spec.key_columns))).alias("kept_rows"),
        )
        written = read_output(spark, folder, c.rejected.schema, "orc").select(F.count(F.lit(1))).scalar()
        parts.append(
            counts.select(F.lit(spec.name).alias("dataset"), "*", written.alias("quarantined_rows"))
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn("balanced", F.col("input_rows") == F.col("kept_rows") + F.col("quarantined_rows"))
