"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved


def _with_least(neighbours: DataFrame, hub: int) -> DataFrame:
    """``neighbours(a, b)`` with the least node among a and all its neighbours.

    Nodes with more than ``hub`` neighbours are looked up in a broadcast table,
    and their rows are dealt out by both ends, so that none fills a task.
    """
    least = neighbours.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"), F.count("*").alias("links"))
    hubs = F.broadcast(least.where(F.col("links") > hub).select(F.col("n").alias("hub"), F.col("least").alias("hub_least")))
    # The value that spreads a hub's rows may name a node; the hub's own least comes first.
    spread = F.when(F.col("hub").isNull(), F.col("a")).otherwise(F.xxhash64("a", "b"))
    joined = neighbours.join(hubs, F.col("a") == F.col("hub"), "left").withColumn("key", spread)
    return joined.join(least.drop("links"), F.col("key") == F.col("n"), "left").select(
        "a", "b", F.least(F.coalesce("hub_least", "least"), "a").alias("least")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``edges(a, b)`` link to another.

    The least node names a component.  Every pass hangs the larger neighbours
    of each node, then the smaller ones, on the least node around it, until
    only stars remain; the number of passes grows with the logarithm of the
    longest path.  Neighbours are never gathered in one row, so a node may have
    any number of them.  Loops are ignored and repeated edges do no harm.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = saved(ordered.where("a > b").distinct()), None
    while True:
        found = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
        # Every edge has two ends, so at most a thousand nodes are hubs.
        hub = max(1000, found[0] // 500)
        both = current.union(current.select("b", "a"))
        large = _with_least(both, hub).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large, hub)
        rehung = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = saved(rehung.where("a > b").distinct())
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
