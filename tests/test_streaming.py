"""Streaming queries over several micro-batches and restarts."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventprep.jobs.streams_sql import STREAM_ENRICH_CLICKS_SQL
from eventprep.sources.topics import FolderTopic, read_stream
from eventprep.spec import MESSAGE_SCHEMA
from eventprep.streaming import feeds
from eventprep.streaming.sinks import drain, start_files
from tests.bags import duck, duck_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def publish_file(spark, folder, topic, records):
    """Append one file of made-up messages: (offset, seconds after T0, text)."""
    rows = [(o, None, None if v is None else v.encode(), topic, 0, T0 + dt.timedelta(seconds=s)) for o, s, v in records]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def split_topics(spark, sf001, tmp_path_factory):
    """The sf0.01 topics rewritten as three files each, in offset order, read one file per micro-batch."""
    root = str(tmp_path_factory.mktemp("topics"))
    out = {}
    for name in ("click_messages", "item_messages"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        lo, hi = df.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        step = (hi - lo) // 3 + 1
        for k in range(3):
            part = df.where((F.col("msg_offset") >= lo + k * step) & (F.col("msg_offset") < lo + (k + 1) * step))
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        out[name] = FolderTopic(f"{root}/{name}", max_files_per_trigger=1)
    return out


def test_recent_dedup_keeps_every_value_and_only_distant_repeats(spark, sf001, split_topics, scratch):
    got = feeds.recent_values(spark, split_topics["click_messages"], scratch)
    src = spark.read.parquet(f"{sf001}/click_messages.parquet")
    assert src.select("value").distinct().count() == got.select("value").distinct().count()
    # Consecutive kept copies of one value lie more than 30 minutes apart.
    previous = F.lag("publish_ts").over(Window.partitionBy("value").orderBy("publish_ts", "msg_offset"))
    gaps = got.select((F.unix_seconds("publish_ts") - F.unix_seconds(previous)).alias("gap"))
    assert gaps.where(F.col("gap") <= 1800).count() == 0


def test_command_line_stream_load_reports_consistent_counts(spark, sf001, scratch, capsys):
    import json

    from eventprep.cli import main

    status = main(["stream-load", "--topics-folder", sf001, "--out", scratch])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    con = duck(sf001)
    assert report["raw_clicks"] == con.sql("SELECT count(*) FROM click_messages").fetchall()[0][0]
    assert report["raw_items"] == con.sql("SELECT count(*) FROM item_messages").fetchall()[0][0]
    assert report["staged_rows"] == len(duck_rows(con, STREAM_ENRICH_CLICKS_SQL)[1])
    assert report["duplicate_rows"] == 0
    assert status == (0 if report["passed"] else 2)
    assert report["production_rows"] == (report["staged_rows"] if report["passed"] else 0)


def test_folder_topic_offsets_are_unique_and_increase_across_publishes(spark, scratch):
    from eventprep.sources.topics import publish, read_batch

    topic = FolderTopic(f"{scratch}/t", name="t")
    values = spark.range(1000).select(F.col("id").cast("string").alias("value")).repartition(7)
    publish(values, topic)
    first = read_batch(spark, topic)
    publish(values, topic)
    both = read_batch(spark, topic)
    assert both.count() == 2000 and both.select("msg_offset").distinct().count() == 2000
    assert both.where("topic_partition != 0").count() == 0
    top_of_first = first.agg(F.max("msg_offset")).first()[0]
    assert both.join(first, ["msg_offset"], "left_anti").agg(F.min("msg_offset")).first()[0] > top_of_first


def test_hourly_counts_take_late_clicks_and_survive_a_restart(spark, scratch):
    topic = FolderTopic(f"{scratch}/clicks", max_files_per_trigger=1)
    # Made-up click records in the plain message form.
    publish_file(spark, topic.path, "c", [
        (1, 60, "1,03/01/2026 1:05,Web,K1,V1,P1,Direct"),
        (2, 61, "2,03/01/2026 1:50,Web,K2,V2,P1,Direct"),
    ])

    def run():
        return {r.window_start.hour: r.clicks for r in feeds.hourly_clicks(spark, topic, f"{scratch}/hourly").collect()}

    assert run() == {1: 2}
    # A late click for hour 1, a republished copy of an earlier record, and a click for hour 2.
    publish_file(spark, topic.path, "c", [
        (3, 9000, "3,03/01/2026 1:30,iOS,K3,V3,P2,Email"),
        (4, 9001, "1,03/01/2026 1:05,Web,K1,V1,P1,Direct"),
        (5, 9002, "5,03/01/2026 2:10,iOS,K5,V5,P2,Email"),
    ])
    assert run() == {1: 3, 2: 1}
    assert run() == {1: 3, 2: 1}


@pytest.mark.parametrize("as_folder", [False, True])
def test_message_table_is_read_whole_as_a_file_or_a_folder(spark, scratch, as_folder):
    from eventprep.jobs.tables import TableFolder

    folder = Path(scratch) / "tables" / "click_messages.parquet"
    records = [(i, None, b"made up", "clicks", 0, None) for i in range(6)]
    spark.createDataFrame(records, MESSAGE_SCHEMA).repartition(1 + as_folder).write.parquet(str(folder))
    if not as_folder:
        written = next(folder.glob("part-*"))
        folder = Path(scratch) / "single" / folder.name
        folder.parent.mkdir()
        folder.write_bytes(written.read_bytes())
    tables = TableFolder(str(folder.parent))
    assert tables.messages(spark, "click_messages").count() == 6
    drain(start_files(read_stream(spark, tables.topic("click_messages")), f"{scratch}/out", f"{scratch}/checkpoint"))
    assert spark.read.parquet(f"{scratch}/out").count() == 6
