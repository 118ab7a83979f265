"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartline.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node connected to each node: ``(node, root)`` for nodes other than roots.

    ``edges`` has two integer columns. Alternating star contraction: every node first hands
    its larger neighbours to its smallest one, then its smaller neighbours, until each
    component is one star. Each round is written to shared storage. No edges give no rows.
    """
    left, right = edges.columns
    tail, head = F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    stars = saved(edges.where(F.col(left) != F.col(right)).select(tail, head).distinct(), "components")
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = saved(small.union(least).distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars


def _state(stars: DataFrame) -> tuple:
    """The number of edges and a sum over their hashes, equal only when nothing changed."""
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]
