"""Command line for the two loads.

    spark-submit eventprep/cli.py batch-load --clicks PATH --items PATH --out ROOT
    python -m eventprep stream-load --topics-folder PATH --out ROOT

Session settings (master, ``spark.checkpoint.dir``, adaptive execution, ...)
come from ``spark-submit`` or the environment.  The run report is printed as
one JSON line.  Exit status: 0 when the gate passed and production was
replaced, 2 when the gate failed (production untouched), 1 on any other error.
"""

from __future__ import annotations

import argparse
import json
import sys

from eventprep.errors import EventPrepError, QualityCheckError


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventprep", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch-load", help="files to production")
    batch.add_argument("--clicks", required=True, help="raw click file or folder")
    batch.add_argument("--items", required=True, help="raw item file or folder")
    batch.add_argument("--format", default="parquet", help="format of both raw inputs (parquet, csv, orc, ...)")
    batch.add_argument("--out", required=True, help="root of staging/, production/ and quarantine/")
    batch.add_argument("--production", help="production snapshot table (default OUT/production)")

    stream = sub.add_parser("stream-load", help="topics to production, draining what is available")
    src = stream.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    src.add_argument("--topics-folder", help="folder holding click_messages and item_messages Parquet files")
    stream.add_argument("--click-topic", default="click_messages")
    stream.add_argument("--item-topic", default="item_messages")
    stream.add_argument("--out", required=True, help="root of checkpoints, cleansed data, staging and quarantines")
    stream.add_argument("--form", choices=["plain", "lossless"], default="plain", help="message form of both topics")
    stream.add_argument("--state-partitions", type=int, help="partitions of stream state, fixed at the first run")
    stream.add_argument("--salt-buckets", type=int, default=8, help="tasks that share a hot item, fixed at the first run")
    stream.add_argument("--production", help="production snapshot table (default OUT/production)")
    return p


def run(argv: list[str] | None = None) -> dict:
    from pyspark.sql import SparkSession

    from eventprep.plans.load import LoadTargets, run_batch_load
    from eventprep.sources.tables import SnapshotTable
    from eventprep.sources.topics import FolderTopic, KafkaTopic
    from eventprep.spec import STAGING_SCHEMA
    from eventprep.streaming.pipeline import run_stream_load

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventprep-{args.command}").getOrCreate()
    out = args.out.rstrip("/")
    production = SnapshotTable(args.production or f"{out}/production", STAGING_SCHEMA)
    if args.command == "batch-load":
        targets = LoadTargets(
            click_quarantine=f"{out}/quarantine/clicks",
            item_quarantine=f"{out}/quarantine/items",
            staging=SnapshotTable(f"{out}/staging", STAGING_SCHEMA),
            production=production,
        )
        return run_batch_load(spark, args.clicks, args.items, targets, fmt=args.format)
    if args.kafka:
        clicks, items = KafkaTopic(args.kafka, args.click_topic), KafkaTopic(args.kafka, args.item_topic)
    else:
        folder = args.topics_folder
        clicks = FolderTopic(folder, args.click_topic, files=f"{args.click_topic}*")
        items = FolderTopic(folder, args.item_topic, files=f"{args.item_topic}*")
    return run_stream_load(
        spark,
        clicks,
        items,
        f"{out}/stream",
        production,
        form=args.form,
        salt_buckets=args.salt_buckets,
        state_partitions=args.state_partitions,
    )


def main(argv: list[str] | None = None) -> int:
    try:
        report = run(argv)
    except QualityCheckError as exc:
        print(json.dumps(exc.report, default=str))
        return 2
    except EventPrepError as exc:
        print(json.dumps({"error": str(exc)}), file=sys.stderr)
        return 1
    print(json.dumps(report, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
