"""The prefix trie against a dictionary of prefixes; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetline.llm.conversation_trie import build_trie, turn_positions, with_end_digests


def made_up_turns(n: int) -> list[tuple[int, int | None, str | None, str | None]]:
    """Conversations that share beginnings, two long ones that part late, and turns without numbers."""
    rng = random.Random(7)
    said = [("user", "hello"), ("user", ""), (None, None), ("assistant", "yes, naïve"), ("user", "why")]
    rows = []
    for conversation in range(n):
        start = rng.choice([0, 1, -3])
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            role, text = said[min(rng.randrange(8), 4) if turn else 0]
            rows.append((conversation, start + 2 * turn, role, text))
    for conversation in (n, n + 1):
        rows += [(conversation, turn, "user", str(turn % 7)) for turn in range(600)]
    rows += [(n + 1, 600, "user", "end"), (n + 2, None, "user", "hello"), (n + 2, 5, "user", "b"), (n + 2, 5, "user", "a"), (None, 1, "user", "x")]
    return rows


def expected(rows, everyone):
    """Every node as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved, digest)."""
    talks = {c: [] for c in everyone}
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(talks):
        path = tuple(t[2:] for t in sorted(talks[c]))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)
    leaves, tokens = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        tokens[node] = sum(tokens[k] for k in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {
        (members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], tokens[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p in members
    }


@pytest.mark.parametrize("task_nodes", [20_000, 40])
def test_nodes_match_a_dictionary_of_prefixes(spark, task_nodes):
    rows = made_up_turns(60)
    everyone = [*range(63), 900, 901]
    turns = spark.createDataFrame(rows, "conversation long, turn int, role string, text string").withColumn("depth", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in [*everyone, 5, None]], "conversation long")
    nodes = with_end_digests(build_trie(turns, ids, task_nodes)).collect()
    found = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes}
    assert len(nodes) == len(found) and found == expected(rows, everyone)


def test_no_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conversation long, turn int, role string, text string")
    ids = spark.createDataFrame([(4,), (2,)], "conversation long")
    root = with_end_digests(build_trie(turns, ids)).collect()
    assert [tuple(r)[:7] for r in root] == [(2, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
    assert build_trie(turns, ids.limit(0)).nodes.count() == 0


def test_positions_follow_turns(spark):
    rows = [(1, 900, "u", "c"), (1, None, "u", "a"), (1, 3, "u", "b"), (1, 3, None, "b"), (2, -700, "u", None)]
    placed = turn_positions(spark.createDataFrame(rows, "conversation long, turn int, role string, text string"))
    assert sorted(tuple(r[c] for c in ("conversation", "position", "role", "text")) for r in placed.collect()) == [
        (1, 1, "u", "a"), (1, 2, "", "b"), (1, 3, "u", "b"), (1, 4, "u", "c"), (2, 1, "u", "")]
