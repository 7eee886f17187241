"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for the nodes of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``. Each pass gives a node the
    smallest label among its neighbours and then that label's own label, so the
    distance covered doubles; passes stop when no label changes. No edges give
    an empty table. Repeated edges and loops are harmless, null ends are ignored.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = reliable_checkpoint(edges.select("a", "b").unionAll(edges.select("b", "a")).distinct())
    labels = reliable_checkpoint(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        nearest = (both.join(labels, F.col("b") == F.col("node"))
                   .groupBy("a").agg(F.min("component").alias("near")))
        lowered = labels.join(nearest, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        above = labels.select(F.col("node").alias("low"), F.col("component").alias("above"))
        moved = reliable_checkpoint(lowered.join(above, "low", "left").select(
            "node", "old", F.least("low", "above").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
