"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``links`` has the long columns ``a`` and ``b``.  In each step a node takes
    the smallest label among its neighbours, then the label of its label, so
    long chains shrink quickly.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("_near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_label"))
        lower = stored(lower, "labels")
        top = lower.select(F.col("node").alias("_label"), F.col("_label").alias("_next"))
        after = stored(lower.join(top, "_label", "left").select(
            "node", F.least("_label", F.coalesce("_next", "_label")).alias("component"), "_old"), "labels")
        labels = after.select("node", "component")
        if not after.where("component <> _old").limit(1).count():
            return labels
