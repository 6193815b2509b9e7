"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` and read back, so that lost executors cost no earlier step."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, label) of every node in ``edges``, two columns of longs; the label is the component's smallest node.

    In each round every node joins its smallest neighbour and the edges are
    drawn anew between what remains, at most half of the nodes.
    """
    a, b = edges.columns
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = stored(both.unionAll(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/edges-0")
    labels, step = None, 0
    while labels is None or not both.isEmpty():
        step += 1
        joins = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"{folder}/joins-{step}")
        if labels is None:
            labels = joins.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            labels = stored(
                labels.join(joins, labels["label"] == joins["a"], "left").select("node", F.coalesce("to", "label").alias("label")),
                f"{folder}/labels-{step}",
            )
        of_a, of_b = joins.select("a", F.col("to").alias("to_a")), joins.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        both = stored(
            both.join(of_a, "a").join(of_b, "b").where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            f"{folder}/edges-{step}",
        )
    return labels
