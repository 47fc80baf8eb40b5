"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin alike share the nodes of their common turns.  What a node
adds up over its subtree is found by centroid decomposition of the edges to
parents: in each component a node is taken out whose removal leaves no part with
more than half of the turns.  The total below it is added to all nodes on its path
to the top of the component, and the parts are treated likewise.  A chain of
very many turns or a first turn that a third of all conversations share is thus
halved again and again, instead of being walked level by level.

Components too large for one task are split by joins over all of them at once;
those that fit are finished inside a task by the same steps.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.timeparts import floor_div
from fleetline.llm.lineage import saved

#: Turns of one conversation are ordered in slices of this many turn numbers.
SLICE_TURNS = 256
#: Components with more nodes are split by joins before tasks finish them.
TASK_NODES = 20_000
#: Members of a node are listed in blocks of this many ids.
DIGEST_BLOCK = 4096


class Trie(NamedTuple):
    """``nodes``, and for every conversation the node ``(conv_id, depth)`` at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _running(rows: DataFrame, order: list[str], values: dict[str, Column], merge) -> DataFrame:
    """Adds each value merged over all earlier rows of the conversation and the row itself.

    Slices are totalled first, so that no task orders a whole conversation.
    """
    inside = Window.partitionBy("conversation", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("c").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col("conversation").alias("c"), F.col("slice").alias("s")).agg(
        *(merge(value).alias(name) for name, value in values.items())
    )
    before = totals.select("c", "s", *(F.coalesce(merge(F.col(n)).over(earlier), F.lit(0)).alias(f"_{n}") for n in values))
    joined = rows.withColumns({name: merge(value).over(inside) for name, value in values.items()}).join(
        before, (F.col("conversation") == F.col("c")) & (F.col("slice") == F.col("s"))
    )
    return joined.drop("c", "s")


def turn_positions(turns: DataFrame) -> DataFrame:
    """``turns(conversation, turn, role, text)`` with ``position`` from 1 within the conversation.

    The order is that of turn, null first; ties are ordered by role and text.  A
    null role or text becomes empty.  Turns without a conversation are left out.
    """
    rows = turns.where("conversation IS NOT NULL").select(
        F.col("conversation").cast("long").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sliced = rows.withColumn("slice", F.coalesce(floor_div(F.col("turn"), SLICE_TURNS), F.lit(-(1 << 60))))
    counted = _running(sliced, ["turn", "role", "text"], {"position": F.lit(1)}, F.sum)
    return counted.withColumn("position", F.col("position") + F.col("_position")).drop("_position", "slice")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn, with two hashes that tell its prefix and that of its parent.

    A prefix is hashed as the exclusive or of its turns, each hashed with its
    position, so prefixes of any length are told apart by 128 bits.
    """
    placed = turn_positions(turns).withColumn("slice", floor_div(F.col("position"), SLICE_TURNS))
    own = {name: F.xxhash64(F.lit(name), "position", "role", "text") for name in ("a", "b")}
    hashed = _running(placed, ["position"], own, F.bit_xor)
    length = placed.groupBy(F.col("conversation").alias("c")).agg(F.max("position").alias("length"))
    whole = hashed.withColumns({n: F.col(n).bitwiseXOR(F.col(f"_{n}")) for n in own})
    return whole.join(length, F.col("conversation") == F.col("c")).select(
        "conversation",
        F.col("position").alias("depth"),
        "a",
        "b",
        *(F.col(n).bitwiseXOR(value).alias(f"parent_{n}") for n, value in own.items()),
        F.length("text").cast("long").alias("chars"),
        (F.col("length") - F.col("position") + 1).alias("rest"),
    )


def finish_components(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds up ``leaves`` and ``tokens`` over the subtrees of whole components.

    ``weight`` is what a node's subtree weighs inside its component.
    """
    nodes = nodes.sort_values(["top", "depth"], kind="stable").reset_index(drop=True)
    place = {node: i for i, node in enumerate(nodes["node"])}
    parent = [place.get(node, -1) for node in nodes["parent"]]
    weight, own = nodes["weight"].tolist(), nodes[["leaves", "tokens"]].to_numpy()
    sums = np.zeros_like(own)
    cuts = np.flatnonzero(np.diff(nodes["top"].to_numpy())) + 1
    waiting = [part.tolist() for part in np.split(np.arange(len(nodes)), cuts)] if len(nodes) else []
    while waiting:
        component = waiting.pop()
        # Nodes with over half of the weight form the path from the top to the centroid.
        path = [i for i in component if 2 * weight[i] > weight[component[0]]]
        centroid = path[-1]
        above, below = [], {}
        home = {}
        for i in component:
            if i == centroid:
                continue
            home[i] = i if parent[i] == centroid else home.get(parent[i], -1)
            (above if home[i] < 0 else below.setdefault(home[i], [])).append(i)
        members = [centroid, *(i for part in below.values() for i in part)]
        sums[path] += own[members].sum(axis=0)
        for i in path[:-1]:
            weight[i] -= weight[centroid]
        waiting += [part for part in (above, *below.values()) if part]
    nodes[["sum_leaves", "sum_tokens"]] += sums
    return nodes


def _subtree_totals(nodes: DataFrame, paths: DataFrame, task_nodes: int) -> DataFrame:
    """``nodes`` with sum_leaves and sum_tokens over their subtrees.

    ``paths(conversation, depth, node)`` has every node on the way to each node's
    first conversation.
    """
    first = paths.where("depth = 1").select(F.col("conversation").alias("conv_id"), F.col("node").alias("top"))
    open_nodes = saved(nodes.join(first, "conv_id").withColumns({"sum_leaves": F.lit(0).cast("long"), "sum_tokens": F.lit(0).cast("long")}))
    columns, done, small = open_nodes.columns, [], []
    while True:
        large = open_nodes.groupBy("top").agg(F.count("*").alias("n"), F.max("weight").alias("total")).where(F.col("n") > task_nodes)
        large = saved(large.select(F.col("top").alias("t"), "total"))
        small.append(open_nodes.join(large, F.col("top") == F.col("t"), "left_anti"))
        if large.isEmpty():
            break
        inside = open_nodes.join(large, F.col("top") == F.col("t"))
        on_path = 2 * F.col("weight") > F.col("total")
        centroids = saved(
            inside.where(on_path)
            .groupBy(F.col("top").alias("t"))
            .agg(F.max(F.struct("depth", "node", "weight")).alias("centroid"))
        )
        # A node lies below the centroid if its first conversation passes through it and goes on.
        located = inside.drop("t").join(centroids, F.col("top") == F.col("t")).drop("t")
        at, child = (paths.select(F.col("conversation").alias(f"c{k}"), F.col("depth").alias(f"d{k}"), F.col("node").alias(f"n{k}")) for k in (0, 1))
        located = located.join(at, (F.col("conv_id") == F.col("c0")) & (F.col("centroid.depth") == F.col("d0")), "left").join(
            child, (F.col("conv_id") == F.col("c1")) & (F.col("centroid.depth") + 1 == F.col("d1")), "left"
        )
        under = F.coalesce((F.col("n0") == F.col("centroid.node")) & (F.col("depth") >= F.col("centroid.depth")), F.lit(False))
        located = saved(located.select(*columns, "centroid", on_path.alias("on_path"), under.alias("under"), F.col("n1").alias("child")))
        below = located.where("under").groupBy(F.col("top").alias("t")).agg(F.sum("leaves").alias("l"), F.sum("tokens").alias("k"))
        is_centroid = F.col("node") == F.col("centroid.node")
        moved = located.join(below, F.col("top") == F.col("t")).withColumns(
            {
                "sum_leaves": F.col("sum_leaves") + F.when(F.col("on_path"), F.col("l")).otherwise(0),
                "sum_tokens": F.col("sum_tokens") + F.when(F.col("on_path"), F.col("k")).otherwise(0),
                "weight": F.col("weight") - F.when(F.col("on_path") & ~is_centroid, F.col("centroid.weight")).otherwise(0),
                "top": F.when(F.col("under") & ~is_centroid, F.col("child")).otherwise(F.col("top")),
            }
        )
        moved = saved(moved.select(*columns, is_centroid.alias("removed")))
        done.append(moved.where("removed").select(columns))
        open_nodes = moved.where("NOT removed").select(columns)
    rest = reduce(DataFrame.union, small)
    tasks = ceil(rest.count() / task_nodes) or 1
    finished = rest.groupBy(F.pmod(F.xxhash64("top"), F.lit(tasks))).applyInPandas(finish_components, rest.schema)
    return reduce(DataFrame.union, [finished, *done])


def build_trie(turns: DataFrame, conversations: DataFrame, task_nodes: int = TASK_NODES) -> Trie:
    """The prefix trie of ``turns(conversation, turn, role, text)``.

    A node stands for one sequence of first turns; role and text count, turn
    numbers only give the order (see ``turn_positions``).  It is named by conv_id,
    the least conversation that begins with it, and depth; the root has depth 0
    and stands for no turns.  ``conversations(conversation)`` lists all of them,
    those without turns too; without any there are no nodes.

    Nodes have parent_conv_id, n_convs, n_children, n_leaves (childless nodes of
    the subtree) and saved_tokens: the characters that the subtree's turns would
    take once more if every conversation stored its own.
    """
    prefixes = saved(_prefixes(turns))
    grouped = saved(
        prefixes.groupBy("depth", "a", "b")
        .agg(
            F.min("conversation").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum("rest").alias("weight"),
            *(F.min(name).alias(name) for name in ("chars", "parent_a", "parent_b")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    keys = grouped.select(F.col("depth").alias("d"), F.col("a").alias("x"), F.col("b").alias("y"), "node", F.col("conv_id").alias("first"))
    same = (F.col("depth") == F.col("d")) & (F.col("a") == F.col("x")) & (F.col("b") == F.col("y"))
    paths = saved(prefixes.join(keys, same).select("conversation", "depth", "node", "first", (F.col("rest") == 1).alias("last")))

    parents = keys.withColumnsRenamed({"node": "parent", "first": "parent_conv_id"})
    up = (F.col("depth") - 1 == F.col("d")) & (F.col("parent_a") == F.col("x")) & (F.col("parent_b") == F.col("y"))
    linked = saved(grouped.join(parents, up, "left").drop("a", "b", "parent_a", "parent_b", "d", "x", "y"))
    children = linked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("p")).agg(F.count("*").alias("n_children"))
    nodes = (
        linked.join(children, F.col("node") == F.col("p"), "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("tokens", (F.col("n_convs") - 1) * F.col("chars"))
        .drop("p", "chars")
    )
    own_paths = paths.select("conversation", "depth", "node")
    summed = saved(_subtree_totals(nodes, own_paths, task_nodes))

    everyone = saved(conversations.select(F.col("conversation").cast("long").alias("conversation")).where("conversation IS NOT NULL").distinct())
    root = everyone.agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    tops = summed.where("depth = 1").agg(
        F.count("*").alias("n_children"), F.sum("sum_leaves").alias("leaves"), F.coalesce(F.sum("sum_tokens"), F.lit(0)).alias("saved_tokens")
    )
    # Both sides have one row.
    top = root.join(F.broadcast(tops)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"), "saved_tokens",
    )
    first = root.select(F.col("conv_id").alias("root_id"))
    others = summed.join(F.broadcast(first)).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "root_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("sum_leaves").alias("n_leaves"), F.col("sum_tokens").alias("saved_tokens"),
    )
    ended = paths.where("last").select("conversation", F.col("first").alias("conv_id"), "depth")
    turnless = everyone.join(ended, "conversation", "left_anti").join(F.broadcast(first)).select(
        "conversation", F.col("root_id").alias("conv_id"), F.lit(0).cast("long").alias("depth")
    )
    return Trie(top.union(others), ended.union(turnless))


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``, a digest of the conversations that end there.

    It is the SHA-256 of their ids in ascending order, joined by commas.  Ids are
    first joined in blocks, so only the text to be hashed is ever in one place.
    """
    listed = (
        trie.ends.groupBy("conv_id", "depth", floor_div(F.col("conversation"), DIGEST_BLOCK).alias("block"))
        .agg(F.array_join(F.array_sort(F.collect_list("conversation")).cast("array<string>"), ",").alias("ids"))
        .groupBy(F.col("conv_id").alias("c"), F.col("depth").alias("d"))
        .agg(F.array_sort(F.collect_list(F.struct("block", "ids"))).alias("blocks"))
        .select("c", "d", F.sha2(F.array_join("blocks.ids", ","), 256).alias("digest"))
    )
    joined = trie.nodes.join(listed, (F.col("conv_id") == F.col("c")) & (F.col("depth") == F.col("d")), "left")
    return joined.withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("c", "d", "digest")
