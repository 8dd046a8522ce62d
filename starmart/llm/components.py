"""Connected components of a graph of any size, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (long): the smallest node of
    its component.

    Every node starts with itself as label. In each round a node and its current label both
    take the smallest label among the node's neighbours, then every node takes its label's
    label. Rounds grow with the logarithm of a component's width. Each round is written to
    the shared checkpoint folder, so none is computed twice. Edges join on their own ends and
    never on a component's root, so a huge component makes no hot key there.
    """
    both = staged(edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        ends = (both.join(labels.select(F.col("node").alias("a"), F.col("label").alias("own")), "a")
                .join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b")
                .filter(F.col("near") < F.col("own")))
        offers = (ends.select(F.explode(F.array("a", "own")).alias("node"), "near")
                  .groupBy("node").agg(F.min("near").alias("near")))
        hooked = staged(labels.join(offers, "node", "left")
                        .select("node", F.least("label", "near").alias("label"),
                                (F.col("near") < F.col("label")).alias("changed")), "hooked")
        if hooked.filter("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = staged(hooked.select("node", "label").join(roots, "label")
                        .select("node", F.col("next").alias("label")), "labels")
