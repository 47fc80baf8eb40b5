"""Hard negatives against a search through all pairs; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetline.llm.hard_negatives import Mining, mine_hard_negatives, shared_lists, fit_centres, walk


def expected(rows, mining: Mining):
    """Rows are (id, label, vector); the scores of every anchor with every row, sorted."""
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(np.dot(vector, v)), i, k) for i, k, v in rows if i != anchor)
        for score, positive in [(-s, i) for s, i, k in ranked if k == label][: mining.positives]:
            fits = [(i, -s) for s, i, k in ranked if k != label and 30 * score <= -100 * s <= 90 * score]
            out += [(anchor, positive, r + 1, i, score, s) for r, (i, s) in enumerate(fits[: mining.negatives])]
    return sorted(out)


def made_up_vectors(n: int) -> list[tuple[int, int, list[float]]]:
    """Clustered directions with ties, zero vectors and many copies of one vector."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 60
    rows = []
    for i in range(n):
        vector = np.floor(centres[i % 6] + rng.normal(size=8) * 25)
        vector = np.zeros(8) if i % 41 == 0 else np.full(8, 30.0) if i % 5 == 1 else vector
        rows.append((i, int(rng.integers(4)), vector.tolist()))
    return rows


@pytest.mark.parametrize("mining", [Mining(), Mining(anchors_per_batch=7, candidates_per_block=60, clusters=3)])
def test_negatives_match_all_pairs(spark, mining):
    rows = made_up_vectors(330)
    odd = [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [float("nan")] + [1.0] * 7), (1030, 1, [None] + [1.0] * 7),
           (1040, 1, [float("inf")] * 8), (1050, 1, [1.0]), (None, 1, [1.0] * 8), (1060, 99, [5.0] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>").withColumn("score", F.lit("x"))
    found = mine_hard_negatives(table, F.col("id") % 10 == 0, mining)
    got = sorted(tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())
    assert got == expected([*rows, (1060, 99, [5.0] * 8)], mining)
    assert mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_repeated_rows_count_each(spark):
    rows = [(0, 1, [10.0, 0.0]), (0, 1, [10.0, 0.0]), (3, 1, [10.0, 0.0]), (5, 2, [5.0, 1.0]), (5, 2, [5.0, 1.0])]
    found = mine_hard_negatives(spark.createDataFrame(rows, "id long, label int, vector array<double>"), F.col("id") == 0)
    assert [(r.positive_id, r["rank"], r.negative_id) for r in found.orderBy("rank").collect()] == [(3, 1, 5), (3, 2, 5)]


def test_bounds_hold_and_end_the_walk_early():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([c + rng.normal(size=(500, 6)) * 2 for c in rng.normal(size=(8, 6)) * 50])
    anchors, centres = vectors[::40], fit_centres(vectors[::40], 8)
    read = 0
    for members, order, bounds in shared_lists(anchors, vectors, centres):
        scores = anchors[members] @ vectors[order].T
        assert (scores <= bounds * np.linalg.norm(anchors[members], axis=1)[:, None]).all()
        read += sum(int((bounds * np.linalg.norm(anchors[m]) >= np.sort(anchors[m] @ vectors.T)[-10]).sum()) for m in members)
    assert read < 0.5 * len(anchors) * len(vectors)
    rows = {"id": np.arange(len(vectors)), "label": np.zeros(len(vectors), int), "vector": vectors}
    own = {"id": -np.arange(1, len(anchors) + 1), "label": np.zeros(len(anchors), int), "vector": anchors,
           "least": np.full((len(anchors), 1), -np.inf), "greatest": np.full((len(anchors), 1), np.inf)}
    found = walk(own, rows, centres, True, 10, step=64)
    for i, anchor in enumerate(anchors):
        assert np.allclose(sorted(found["score"][found["place"] == i]), np.sort(anchor @ vectors.T)[-10:])
