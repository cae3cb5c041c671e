"""The whole batch load, files to production, as one entry point."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.errors import QualityCheckError
from eventprep.plans.cleanse import cleanse
from eventprep.plans.enrich import enrich_via_snapshot
from eventprep.plans.gate import promote_if_clean
from eventprep.sources.files import read_declared, read_output, write_files
from eventprep.sources.tables import SnapshotTable
from eventprep.spec import CLICKS, ITEMS
from eventprep.workspace import new_run_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadTargets:
    """Where a load writes: both quarantine folders, staging and production."""

    click_quarantine: str
    item_quarantine: str
    staging: object  # SnapshotTable or JdbcTable
    production: object
    quarantine_format: str = "orc"


REPORT_COLUMNS = (
    "raw_clicks",
    "raw_items",
    "rejected_clicks",
    "rejected_items",
    "staged_rows",
    "null_key_rows",
    "duplicate_rows",
    "passed",
    "production_rows",
)


def stage_batch(
    spark: SparkSession,
    clicks_path: str,
    items_path: str,
    targets: LoadTargets,
    fmt: str = "parquet",
    tz: str = "UTC",
) -> dict:
    """Cleanse both files, quarantine rejects, replace staging; returns the input and reject counts.

    Each run's rejected rows go to a ``load_run=<id>`` partition of the
    quarantine folders, so a folder shared by many runs keeps them apart and
    the reported counts are this run's.
    """
    clicks = cleanse(read_declared(spark, clicks_path, CLICKS.raw_schema, fmt), CLICKS, tz)
    items = cleanse(read_declared(spark, items_path, ITEMS.raw_schema, fmt), ITEMS, tz)
    run_id = uuid.uuid4().hex[:12]
    click_rejects = f"{targets.click_quarantine.rstrip('/')}/load_run={run_id}"
    item_rejects = f"{targets.item_quarantine.rstrip('/')}/load_run={run_id}"
    write_files(clicks.rejected, click_rejects, targets.quarantine_format, "errorifexists")
    write_files(items.rejected, item_rejects, targets.quarantine_format, "errorifexists")
    catalogue = f"{new_run_dir(spark, 'catalogue')}/items"
    targets.staging.replace(spark, enrich_via_snapshot(spark, clicks.result, items.result, catalogue))

    def count_rows(df: DataFrame) -> int:
        return df.agg(F.count(F.lit(1))).first()[0]

    counts = {
        "raw_clicks": count_rows(clicks.normalised),
        "raw_items": count_rows(items.normalised),
        "rejected_clicks": count_rows(read_output(spark, click_rejects, clicks.rejected.schema, targets.quarantine_format)),
        "rejected_items": count_rows(read_output(spark, item_rejects, items.rejected.schema, targets.quarantine_format)),
    }
    log.info("staged load run %s: %s", run_id, counts)
    return counts


def run_batch_load(
    spark: SparkSession,
    clicks_path: str,
    items_path: str,
    targets: LoadTargets,
    fmt: str = "parquet",
    tz: str = "UTC",
    raise_on_failure: bool = True,
) -> dict:
    """Files to production: cleanse and join, replace staging, gate, promote on success.

    Returns the run report; raises :class:`QualityCheckError` on a
    failed gate unless ``raise_on_failure`` is false.
    """
    counts = stage_batch(spark, clicks_path, items_path, targets, fmt, tz)
    staging = targets.staging if isinstance(targets.staging, SnapshotTable) else targets.staging.read(spark)
    try:
        gate = promote_if_clean(spark, staging, targets.production, raise_on_failure=raise_on_failure)
    except QualityCheckError as exc:
        exc.report.update(counts)
        raise
    return {**counts, **gate}


def report_frame(spark: SparkSession, report: dict) -> DataFrame:
    """The run report as a one-row DataFrame with fixed column types."""
    schema = (
        "raw_clicks bigint, raw_items bigint, rejected_clicks bigint, rejected_items bigint, "
        "staged_rows bigint, null_key_rows bigint, duplicate_rows bigint, passed boolean, "
        "production_rows bigint"
    )
    return spark.createDataFrame([tuple(report[c] for c in REPORT_COLUMNS)], schema)

