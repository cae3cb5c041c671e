"""Quality checks and reconciliation over the staging and production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventprep.errors import QualityCheckError
from eventprep.jobs.tables import TableFolder
from eventprep.operators import quality
from eventprep.operators.compare import key_changes
from eventprep.operators.compare import table_diff as _table_diff
from eventprep.operators.dedup import first_per_key
from eventprep.operators.dedup import latest_per_key as _latest_per_key
from eventprep.spec import STAGING


def _outcome(check: DataFrame, what: str) -> DataFrame:
    """Run a check that raises on failure, and turn either outcome into its row."""
    try:
        row = quality.require(check, what)
    except QualityCheckError as failed:
        row = failed.report
    return check.sparkSession.createDataFrame([tuple(row[c] for c in check.columns)], check.schema)


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging row count and whether it is above zero."""
    return _outcome(quality.check_not_empty(TableFolder(tables_dir).staged_clicks(spark)), "rows in staging")


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with a missing session, click or visitor id, and whether there are none."""
    staged = TableFolder(tables_dir).staged_clicks(spark)
    return _outcome(quality.check_null_keys(staged, STAGING.gate_columns), "filled keys in staging")


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows beyond one per (session, item), and whether there are none."""
    staged = TableFolder(tables_dir).staged_clicks(spark)
    return _outcome(quality.check_unique_keys(staged, STAGING.key_columns), "unique keys in staging")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging keys carried by two or more rows, with row and distinct-id counts."""
    return quality.duplicate_keys(TableFolder(tables_dir).staged_clicks(spark), STAGING.key_columns)


def gate_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that would make the gate fail, flagged by reason."""
    return quality.gate_failures(
        TableFolder(tables_dir).staged_clicks(spark), STAGING.gate_columns, STAGING.key_columns
    )


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staging row per (session, item): the earliest click, then the smallest id."""
    return first_per_key(TableFolder(tables_dir).staged_clicks(spark), STAGING.dedup_keys, STAGING.survivor_order)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staging row per (session, item): a latest click."""
    return _latest_per_key(TableFolder(tables_dir).staged_clicks(spark), STAGING.dedup_keys, "event_timestamp")


def table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows found only in staging or only in production."""
    tables = TableFolder(tables_dir)
    return _table_diff(tables.staged_clicks(spark), tables.prod_clicks(spark), "staging", "production")


def promotion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys production would gain, change, keep or lose if staging replaced it."""
    tables = TableFolder(tables_dir)
    return key_changes(tables.staged_clicks(spark), tables.prod_clicks(spark), list(STAGING.key_columns))
