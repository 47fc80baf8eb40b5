"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the least node names a component.

    Every node points to a lower node of its component.  In each pass it learns
    the least grandparent among its neighbours, passes that on to its parent, and
    moves up to its own grandparent, so paths shrink by about half.  Neighbours
    are only ever reduced to their least value, never gathered, so a node may have
    any number of them.  ``keep`` computes a table once and returns it.
    """
    both = keep(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    parents, state = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("parent"))), None
    while True:
        up = parents.select(F.col("node").alias("p"), F.col("parent").alias("grand"))
        raised = keep(parents.join(up, F.col("parent") == F.col("p")).select("node", "parent", "grand"))
        found = tuple(raised.agg(*(F.sum(F.col(c).cast("decimal(38,0)")) for c in ("parent", "grand"))).first())
        if found == state:
            return parents.withColumnRenamed("parent", "component")
        state = found
        around = raised.select(F.col("node").alias("n"), F.col("grand").alias("least"))
        least = both.join(around, F.col("b") == F.col("n")).groupBy(F.col("a").alias("n")).agg(F.min("least").alias("least"))
        offers = raised.join(least, F.col("node") == F.col("n")).select(
            F.inline(
                F.array(
                    F.struct(F.col("node").alias("node"), F.least("grand", "least").alias("parent")),
                    F.struct(F.col("parent").alias("node"), F.least("grand", "least").alias("parent")),
                )
            )
        )
        parents = keep(offers.groupBy("node").agg(F.min("parent").alias("parent")))
