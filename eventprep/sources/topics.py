"""Message topics with two interchangeable backends.

* :class:`KafkaTopic` -- a Kafka topic, read with ``startingOffsets=earliest``.
* :class:`FolderTopic` -- Parquet files in a folder with the same columns as
  a Kafka record, read by Spark's file stream source.  It needs no broker and
  suits replays, tests and archived topics.

Whatever the backend, a topic reads as the columns ``msg_offset, msg_key,
value, topic, topic_partition, publish_ts`` (see ``spec.MESSAGE_SCHEMA``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.errors import MissingInputError, PublishError
from eventprep.spec import MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        opts.update(self.options)
        return opts


@dataclass(frozen=True)
class FolderTopic:
    """Parquet message files under ``path``; ``files`` optionally filters file names (a glob)."""

    path: str
    name: str = "topic"
    files: str | None = None
    max_files_per_trigger: int | None = None


Topic = KafkaTopic | FolderTopic


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("publish_ts"),
    )


def _folder_options(topic: FolderTopic) -> dict[str, str]:
    opts = {}
    if topic.files:
        opts["pathGlobFilter"] = topic.files
    if topic.max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(topic.max_files_per_trigger)
    return opts


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Subscribe to a topic as a stream, from its earliest record."""
    if isinstance(topic, KafkaTopic):
        return _from_kafka(spark.readStream.format("kafka").options(**topic._reader_options()).load())
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .options(**_folder_options(topic))
        .parquet(topic.path)
        .select(*MESSAGE_SCHEMA.fieldNames())
    )


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read everything currently in a topic as a batch DataFrame."""
    if isinstance(topic, KafkaTopic):
        opts = topic._reader_options()
        opts.pop("failOnDataLoss", None)
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    opts = {"pathGlobFilter": topic.files} if topic.files else {}
    try:
        return spark.read.schema(MESSAGE_SCHEMA).options(**opts).parquet(topic.path).select(
            *MESSAGE_SCHEMA.fieldNames()
        )
    except Exception as exc:
        raise MissingInputError(f"cannot read topic folder {topic.path}: {exc}") from exc


def publish(values: DataFrame, topic: Topic, value_column: str = "value") -> None:
    """Publish one message per row of ``values[value_column]`` (a batch write).

    Kafka assigns offsets itself.  A folder topic is one logical partition:
    offsets continue from the largest offset already in the folder, plus
    ``monotonically_increasing_id()``, so they are unique and increase with
    every publish (with gaps).  One publisher at a time per folder topic.
    Failures raise :class:`PublishError`.
    """
    value = F.col(value_column).cast("string")
    try:
        if isinstance(topic, KafkaTopic):
            (
                values.select(value.alias("value"))
                .write.format("kafka")
                .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                .option("topic", topic.name)
                .options(**topic.options)
                .save()
            )
            return
        spark = values.sparkSession
        base = _next_offset(spark, topic)
        records = values.select(
            (F.lit(base) + F.monotonically_increasing_id()).alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.encode(value, "UTF-8").alias("value"),
            F.lit(topic.name).alias("topic"),
            F.lit(0).alias("topic_partition"),
            F.current_timestamp().alias("publish_ts"),
        )
        records.write.mode("append").parquet(topic.path)
    except Exception as exc:
        raise PublishError(f"publishing to topic {topic} failed: {exc}") from exc


def _next_offset(spark: SparkSession, topic: FolderTopic) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(topic.path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    last = read_batch(spark, topic).agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else int(last) + 1
