"""Topics of several partitions: records read in any order, over several runs, give the same tables."""

import datetime as dt
import random

import pytest
from eventprep.sources.topics import FolderTopic
from eventprep.spec import  MESSAGE_SCHEMA
from eventprep.streaming import feeds

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def publish(spark, folder, records):
    """Add one file of made-up messages: (partition, offset, minutes after T0, text)."""
    rows = [(o, None, None if v is None else v.encode(), "t", p, T0 + dt.timedelta(minutes=m)) for p, o, m, v in records]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return FolderTopic(folder, max_files_per_trigger=1)


def click(click_id, minute, session="K1", item="P1", visitor="V1"):
    return f"{click_id},03/01/2026 {minute // 60}:{minute % 60:02d},Web,{session},{visitor},{item},Direct"


def test_recent_dedup_never_loses_a_late_new_value(spark, scratch):
    topic = publish(spark, f"{scratch}/t", [(0, 1, 0, "a"), (0, 2, 29, "a"), (0, 3, 58, "a"), (0, 4, 200, "b"), (0, 5, 200, None), (0, 6, 201, None)])
    got = lambda: sorted(r.msg_offset for r in feeds.recent_values(spark, topic, f"{scratch}/run").collect())
    assert got() == [1, 4, 5]
    # New but published hours before the newest record; a repeat; and "a" again, long after.
    publish(spark, topic.path, [(1, 7, 10, "late and new"), (0, 8, 215, "b"), (0, 9, 216, "a")])
    assert got() == [1, 4, 5, 7, 9]
    publish(spark, topic.path, [(0, 10, 246, "b"), (0, 11, 245, "a"), (0, 12, 260, "c")])
    assert got() == [1, 4, 5, 7, 9, 10, 12]
    assert got() == [1, 4, 5, 7, 9, 10, 12]


def test_recent_dedup_laws_hold_for_random_topics(spark, scratch):
    pick = random.Random(5)
    minutes = sorted(pick.uniform(0, 400) for _ in range(200))
    records = [(0, i, m, pick.choice("abcdefgh")) for i, m in enumerate(minutes)]
    for k in range(4):
        topic = publish(spark, f"{scratch}/t", records[50 * k : 50 * k + 50])
        kept = feeds.recent_values(spark, topic, f"{scratch}/run").collect()
    times = {}
    for r in sorted(kept, key=lambda r: r.publish_ts):
        times.setdefault(bytes(r.value), []).append(r.publish_ts)
    assert len(times) == len({v for *_, v in records})
    assert all(b - a > dt.timedelta(minutes=30) for t in times.values() for a, b in zip(t, t[1:]))


def test_feeds_go_on_where_they_stopped(spark, scratch):
    clicks = publish(spark, f"{scratch}/c", [(0, 1, 1, click("1", 1)), (0, 2, 2, click("1", 1))])
    items = publish(spark, f"{scratch}/i", [(0, 1, 1, "P1,5,T,D")])
    catalogue = spark.createDataFrame([("P1", 5.0, "T", "d")], "item_id string, item_price double, product_type string, department_name string")
    runs = {
        "archive": lambda root: feeds.archive_topic(spark, clicks, root),
        "unpack": lambda root: feeds.unpack_clicks(spark, clicks, root),
        "distinct": lambda root: feeds.distinct_values(spark, clicks, root),
        "join": lambda root: feeds.join_topics(spark, clicks, items, root),
        "catalogue": lambda root: feeds.enrich_from_catalogue(spark, clicks, catalogue, root),
    }
    counts = lambda: {name: run(f"{scratch}/{name}").count() for name, run in runs.items()}
    assert counts() == {"archive": 2, "unpack": 2, "distinct": 1, "join": 2, "catalogue": 1}
    publish(spark, clicks.path, [(1, 1, 0, click("1", 1)), (1, 2, 5, click("2", 2, "K2"))])
    expected = {"archive": 4, "unpack": 4, "distinct": 2, "join": 4, "catalogue": 2}
    assert counts() == expected
    assert counts() == expected
    assert {r.msg_offset for r in feeds.distinct_values(spark, clicks, f"{scratch}/distinct").where("topic_partition = 1").collect()} == {1, 2}
