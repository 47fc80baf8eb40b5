"""Sharding, source mixing and connected components against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_weights
from fleetline.llm.components import connected_components
from fleetline.llm.jobs import source_mix, word_count
from fleetline.llm.mixing import cyclic_weights, mix_sources, repeat_documents, source_targets
from fleetline.llm.sharding import assign_shards, permute


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65537])
def test_permutation_is_a_bijection_with_an_inverse(size):
    numbers = np.arange(size)
    moved = permute(numbers, size, seed=3)
    assert sorted(moved) == list(numbers)
    assert (permute(moved, size, seed=3, backwards=True) == numbers).all()


def test_shards_are_even_and_slots_gapless_with_nulls_and_repeats(spark):
    rows = [(i if i % 7 else None, "x", 1) for i in range(101)] + [(5, "x", 1)] * 30
    table = spark.createDataFrame(rows, "id long, text string, slot int")
    placed = assign_shards(table, ["id"], 4)
    again = assign_shards(table.repartition(7), ["id"], 4)
    slots = {}
    for row in placed.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sorted(map(len, slots.values())) == [32, 33, 33, 33]
    assert sorted(map(str, placed.collect())) == sorted(map(str, again.collect()))
    assert assign_shards(table.limit(0), ["id"], 4).count() == 0


def reshared(sizes: list[int], weights: list[float], cap: float) -> list[float]:
    """Targets by clamping and resharing until none is above its cap."""
    fixed: dict[int, float] = {}
    while True:
        left = sum(sizes) - sum(fixed.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in fixed)
        found = [fixed.get(i, left * w / open_weight if open_weight else 0) for i, w in enumerate(weights)]
        above = [i for i, t in enumerate(found) if i not in fixed and t > cap * sizes[i]]
        if not above:
            return found
        fixed |= {i: cap * sizes[i] for i in above}


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 3, 5, 40, 0], [7], [10, 1, 1, 1, 1, 500, 2000]])
def test_targets_match_repeated_resharing(spark, sizes):
    names = [chr(97 + i) for i in range(len(sizes) - 1)] + [None]
    table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(cyclic_weights(table)).collect()}
    expected = reshared(sizes, [1.0 + i % 3 for i in range(len(sizes))], 3.0)
    assert [found[n] for n in names] == pytest.approx(expected)


def test_mix_meets_targets_and_repeats_documents(spark):
    rows = [(i, [None, "a", "b", "c"][i % 4] if i % 10 else "a", i % 13) for i in range(2000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long").withColumn("mix", F.lit("other"))
    mixed = mix_sources(docs, F.col("size"), ["id"])
    taken = mixed.groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target")
    )
    assert all(abs(r.taken - r.target) <= 6.5 for r in taken.collect())
    assert repeat_documents(mixed).count() == mixed.agg(F.sum("mix.copies")).first()[0]
    assert mixed.where("mix.copies > 3").count() == 0
    assert mix_sources(docs.limit(0), F.col("size"), ["id"]).count() == 0


def test_source_with_many_missing_ids_meets_its_target(spark, tmp_path):
    rows = [(i if i % 3 else None, f"w{i} " * (1 + i % 5), "abc"[i % 2 + (i % 7 == 0)]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = source_mix(spark, str(tmp_path)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 2.5 for r in mixed.collect())
    taken = mix_to_weights(spark, docs, "").groupBy("source").agg(F.sum(word_count()).alias("taken"))
    assert sorted(map(tuple, taken.collect())) == sorted((r.source, r.taken) for r in mixed.collect())


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


def test_components_around_hubs(spark):
    """Two stars of 3,000 leaves, one with its hub in the middle of the ids, joined by a path."""
    edges = [(3000, i) for i in range(6001) if i % 2] + [(7000, i) for i in range(7001, 10_001)] + [(1, 6500), (6500, 7001), (20_000, 20_001)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {node for edge in edges for node in edge}
    assert {r.node: r.component for r in found} == {node: 1 if node < 20_000 else 20_000 for node in nodes}
    assert len(found) == len(nodes)
