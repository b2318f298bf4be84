"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``pairs`` is directed (node, other). With ``only_larger`` just neighbours
    beyond the node are moved, else the node moves with them.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(least, "node")
    if only_larger:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame, source: str, target: str, keep) -> DataFrame:
    """(node, component) of every node on an edge; the component is its least node.

    Runs until nothing changes; long chains take logarithmically many rounds.
    ``keep`` stores a DataFrame durably and returns it reread.
    """
    stars = edges.select(F.greatest(source, target).alias("node"), F.least(source, target).alias("other")).where("node != other").distinct()
    stars, before = keep(stars), None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_least(both, only_larger=True).where("node != other").distinct()
        stars = keep(_linked_to_least(large, only_larger=False).where("node != other").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = edges.select(F.col(source).alias("node")).unionByName(edges.select(F.col(target).alias("node"))).where("node is not null").distinct()
    return ends.join(stars, "node", "left").select("node", F.coalesce("other", "node").alias("component"))
