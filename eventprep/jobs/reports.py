"""Reporting jobs over the production click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventprep.jobs.tables import TableFolder
from eventprep.operators import reports


def clicks_by_department_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks and distinct visitors per department."""
    return reports.clicks_by_department_day(TableFolder(tables_dir).prod_clicks(spark))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most clicked items."""
    return reports.top_items(TableFolder(tables_dir).prod_clicks(spark), 10)


def device_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clicks by device and traffic source."""
    return reports.device_source_mix(TableFolder(tables_dir).prod_clicks(spark))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per browsing session."""
    return reports.session_summary(TableFolder(tables_dir).prod_clicks(spark))


def distinct_visitors_per_item_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per item, within a few percent."""
    return reports.distinct_visitors_approx(TableFolder(tables_dir).prod_clicks(spark))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of clicked prices per department."""
    return reports.price_quantiles_approx(TableFolder(tables_dir).prod_clicks(spark))


def also_clicked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items most often clicked in the same sessions, for each item."""
    return reports.also_clicked(TableFolder(tables_dir).prod_clicks(spark))
