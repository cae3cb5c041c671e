"""Connected components of an edge table, by the smallest id that each vertex can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(id, component)`` for each end of ``edges (a long, b long)``.

    Every pass takes the smallest label among a vertex's neighbours and then the
    label of that label, so paths halve and a few passes are enough. Each pass is a
    written table: a hub's many edges reach the joins straight from a shuffle, which
    adaptive execution can split. No edges give no rows.
    """
    both = written(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        heard = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = written(
            labels.join(heard, F.col("id") == F.col("a"), "left").select("id", "component", F.least("component", "heard").alias("next")),
            "labels",
        )
        far = nearer.select(F.col("id").alias("at"), F.col("next").alias("beyond"))
        moved = written(
            nearer.join(far, F.col("next") == F.col("at"), "left").select("id", F.col("component").alias("old"), F.least("next", "beyond").alias("component")),
            "labels",
        )
        labels = moved.select("id", "component")
        if moved.where("old <> component").isEmpty():
            return labels
