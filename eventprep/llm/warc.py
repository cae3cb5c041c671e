"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256, however many pages share them.
The exact header of every WARC record is kept in a table of its own. Reading joins
the two and gives back each record as it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventprep.llm.shared import written

#: Smaller payloads are repeated as full responses; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, header string, payload_key string"
PAYLOADS = "payload_key string, payload binary"


def _line(name: str, value: Column) -> Column:
    """A header line; nothing where the value is NULL. Line breaks in a value are escaped."""
    value = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", least: int = LEAST_REVISIT_BYTES) -> None:
    """Archive every row of ``pages (page_id, url, html)`` in ``folder``, which must not exist.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest
    ``page_id`` is the response and the others revisit it. Smaller ones are all responses.
    A NULL ``html`` is an empty payload, and a NULL ``url`` leaves its line out. Rows that
    repeat a ``page_id``, or have none, get a record each. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("payload_key", F.sha2("payload", 256))
    small = written(full.select("page_id", "url", "payload_key", F.sha1("payload").alias("sha1"), F.length("payload").alias("size")), "pages")
    keepers = written(small.groupBy("payload_key").agg(F.max("page_id").alias("response")), "responses")

    # The page number is part of the key, so a payload that very many pages share spreads over
    # the tasks; what the join has brought together is also free of repeats without another shuffle.
    numbered = lambda df, page: df.withColumn("page", F.coalesce(page, F.lit(-1).cast("long")))
    key = ["payload_key", "page"]
    stored = numbered(full, "page_id").select(*key, "payload").join(numbered(keepers, "response").select(*key), key).dropDuplicates(key)
    stored.select("payload_key", "payload").write.parquet(f"{folder}/payloads")

    revisits = (F.col("size") >= least) & ~F.col("page_id").eqNullSafe(F.col("response"))
    kind = F.when(revisits, "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", kind), _line("WARC-Record-ID", _record_id(F.col("page_id"))), _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _line("WARC-Refers-To", F.when(revisits, _record_id(F.col("response")))),
        _line("WARC-Profile", F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.lit(len(HTTP)) + F.when(revisits, 0).otherwise(F.col("size"))), F.lit("\r\n" + HTTP),
    )
    small.join(keepers, "payload_key").select("page_id", header.alias("header"), "payload_key").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records back, each joined to its payload, revisits too.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest`` and
    ``payload_bytes`` (of the stored payload), ``payload`` and ``record``: the record's exact
    bytes. ``intact`` says whether the stored payload still has the digest in the header and the one it is stored under.
    """
    payloads = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads")
    payloads = payloads.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long"), "verified": F.sha2("payload", 256) == F.col("payload_key")})
    records = spark.read.schema(RECORDS).parquet(f"{folder}/records")
    field = lambda name, value="([^\r]*)": F.nullif(F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    kind = field("WARC-Type")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "payload_key", "left").select(
        "page_id", kind.alias("record_type"), field("WARC-Refers-To", "<urn:page:([0-9-]+)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"), "payload_digest", "payload_bytes", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"),
        F.coalesce(F.col("verified") & (F.col("payload_digest") == field("WARC-Payload-Digest", "sha1:([0-9a-f]*)")), F.lit(False)).alias("intact"),
    )
