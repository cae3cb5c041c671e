"""eventprep: cleanse, enrich and quality-gate click and item feeds on Spark.

The package turns two raw feeds -- a click log and an item catalogue, arriving
as files or as message topics -- into a cleansed, joined staging table, and
promotes that table to production only when its quality checks pass.

Layout:

* ``functions`` -- column expressions (trimming, strict parsing, null-key tests,
  message packing), all built from Spark's own SQL functions.
* ``operators`` -- DataFrame -> DataFrame steps (casts, dedup, joins, checks,
  table comparison, profiles and reports) that serve batch and streams alike.
* ``sources`` -- files, message topics (Kafka or a folder), JDBC tables and
  snapshot folder tables.
* ``plans`` -- the batch load: cleanse, enrich, gate and promote.
* ``streaming`` -- the same load as Structured Streaming queries.
* ``jobs`` -- ready-made jobs over a folder of named tables.
* ``cli`` -- ``batch-load`` and ``stream-load`` from the command line.
"""

from eventprep.spec import CLICKS, ITEMS, STAGING, DatasetSpec

__all__ = ["CLICKS", "ITEMS", "STAGING", "DatasetSpec"]
