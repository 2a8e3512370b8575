"""Connected components of a large graph by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.sources.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links(a, b)`` with the ``component`` they belong to (one of its nodes).

    Each round joins every node to the neighbour (or itself) that comes first in a random
    order of that round, and keeps the links between different joined nodes.  A constant
    share of the nodes goes each round, whatever the shape of the graph, chains included.
    Links, labels and counts stay in tables of the shared folder; a node with very many
    links is aggregated before the shuffle.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct())

    links = staged(tidy(links), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64(F.lit(turn), "b"), F.col("b"))
        own = F.struct(F.xxhash64(F.lit(turn), "a"), F.col("a").alias("b"))
        joined = staged(both.groupBy("a").agg(F.min(order).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", own)["b"].alias("component")),
                        "labels")
        if labels is None:
            labels = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = (labels.join(later, "component", "left")
                      .select("node", F.coalesce("next", "component").alias("component")))
        a = joined.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        b = joined.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        links = staged(tidy(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))),
                       "links")
        turn += 1
    return labels
