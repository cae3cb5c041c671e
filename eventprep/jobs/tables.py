"""A folder of named Parquet tables, read with the declared schemas of the load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventprep.sources.files import read_declared
from eventprep.sources.topics import FolderTopic, read_batch
from eventprep.spec import CLICKS, ITEMS, STAGING_SCHEMA

CLICK_LOG = "click_log"
ITEM_FEED = "item_feed"
CLICK_MESSAGES = "click_messages"
ITEM_MESSAGES = "item_messages"
PARTITIONED_CLICK_MESSAGES = "partitioned_click_messages"
ITEM_UPDATE_MESSAGES = "item_update_messages"
STAGED_CLICKS = "staged_clicks"
PROD_CLICKS = "prod_clicks"


@dataclass(frozen=True)
class TableFolder:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def click_log(self, spark: SparkSession) -> DataFrame:
        return read_declared(spark, self.path(CLICK_LOG), CLICKS.raw_schema)

    def item_feed(self, spark: SparkSession) -> DataFrame:
        return read_declared(spark, self.path(ITEM_FEED), ITEMS.raw_schema)

    def staged_clicks(self, spark: SparkSession) -> DataFrame:
        return read_declared(spark, self.path(STAGED_CLICKS), STAGING_SCHEMA, require_rows=False)

    def prod_clicks(self, spark: SparkSession) -> DataFrame:
        return read_declared(spark, self.path(PROD_CLICKS), STAGING_SCHEMA, require_rows=False)

    def topic(self, name: str) -> FolderTopic:
        """The messages of a table, which may be one file or a folder of files."""
        # Streams take a single file only where the path is a pattern.
        return FolderTopic(self.path(f"{{{name}}}"), name=name)

    def messages(self, spark: SparkSession, name: str) -> DataFrame:
        return read_batch(spark, self.topic(name))
