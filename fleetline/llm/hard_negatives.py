"""Hard negatives by exact inner-product search over lists that anchors share.

Anchors are clustered by direction.  For each cluster the candidates are sorted
once by an upper bound: the greatest inner product that an anchor of length one
can have with them anywhere inside the cluster's angle.  Every anchor of the
cluster walks that list from the top and stops where the bound proves that no
later candidate can enter its result.  Results are exact.

Candidates are dealt into blocks and anchors into batches, so a task holds one of
each whatever the size of the tables; the best of all blocks are merged after.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved


@dataclass(frozen=True)
class Mining:
    """What to look for, and how the search is split up; the latter changes no result."""

    positives: int = 5
    negatives: int = 10
    # A negative's score must lie between these percentages of the positive's.
    least_percent: int = 30
    most_percent: int = 90
    clusters: int = 16
    # Cluster centres are fitted on about this many anchors.
    fitted_anchors: int = 4096
    anchors_per_batch: int = 4096
    candidates_per_block: int = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors(id, label, vector)`` without nulls, of the commonest length and finite throughout."""
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    found = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    length = found.select(F.mode(F.size("vector"), True)).first()[0]
    return found.where(F.size("vector") == F.lit(length))


def fit_centres(vectors: np.ndarray, clusters: int, passes: int = 8) -> np.ndarray:
    """Directions of at most ``clusters`` clusters, by spherical k-means from evenly spaced rows."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(passes):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def shared_lists(
    anchors: np.ndarray, candidates: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cluster its anchors, the candidates in falling order of their bound, and the bounds."""
    length = np.linalg.norm(anchors, axis=1)
    reach = np.linalg.norm(candidates, axis=1)
    cosines = anchors @ centres.T / np.maximum(length, 1e-300)[:, None]
    nearest = np.argmax(cosines, axis=1)
    for cluster in np.unique(nearest):
        members = np.flatnonzero(nearest == cluster)
        widest = np.arccos(np.clip(cosines[members, cluster], -1, 1)).max()
        angles = np.arccos(np.clip(candidates @ centres[cluster] / np.maximum(reach, 1e-300), -1, 1))
        # The last term covers rounding.
        bounds = reach * (np.cos(np.maximum(angles - widest, 0)) + 1e-6)
        order = np.argsort(-bounds, kind="stable")
        yield members, order, bounds[order]


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """Of rows (place, score, id) the ``most`` of each place with the highest score, ties by least id."""
    found = found[np.lexsort((found["id"], -found["score"], found["place"]))]
    begins = np.searchsorted(found["place"], found["place"])
    return found[np.arange(len(found)) - begins < most]


def walk(
    anchors: dict[str, np.ndarray], candidates: dict[str, np.ndarray], centres: np.ndarray, same: bool, most: int, step: int = 512
) -> np.ndarray:
    """The best candidates of every anchor in each of its score ranges.

    ``least`` and ``greatest`` of an anchor hold its ranges in hundredths of a
    score.  ``same`` asks for candidates of the anchor's label, else of others.
    Returns rows of place, score and id; place is anchor * ranges + range.
    """
    ranges = anchors["least"].shape[1]
    lengths = np.linalg.norm(anchors["vector"], axis=1)
    results = np.empty(0, [("place", np.int64), ("score", float), ("id", np.int64)])
    for members, order, bounds in shared_lists(anchors["vector"], candidates["vector"], centres):
        found, worst = results[:0], anchors["least"] / 100
        walking = members
        for begin in range(0, len(order), step):
            # An anchor goes on while the bound reaches what any of its ranges still accepts.
            walking = walking[bounds[begin] * lengths[walking] >= worst[walking].min(axis=1)]
            if not len(walking):
                break
            part = order[begin : begin + step]
            scores = anchors["vector"][walking] @ candidates["vector"][part].T
            fits = (anchors["label"][walking][:, None] == candidates["label"][part]) == same
            fits &= anchors["id"][walking][:, None] != candidates["id"][part]
            fresh = [found]
            for k in range(ranges):
                own = walking[:, None]
                inside = fits & (scores >= worst[own, k]) & (100 * scores >= anchors["least"][own, k])
                who, which = np.nonzero(inside & (100 * scores <= anchors["greatest"][own, k]))
                rows = np.empty(len(who), found.dtype)
                rows["place"], rows["score"], rows["id"] = walking[who] * ranges + k, scores[who, which], candidates["id"][part[which]]
                fresh.append(rows)
            found = _best(np.concatenate(fresh), most)
            last = np.flatnonzero(np.bincount(found["place"], minlength=worst.size) >= most)
            worst.flat[last] = found["score"][np.searchsorted(found["place"], last, "right") - 1]
        results = np.concatenate([results, found])
    return results


def _search(anchors: DataFrame, vectors: DataFrame, centres: np.ndarray, same: bool, most: int, shape: tuple[int, int]) -> DataFrame:
    """Best candidates of every anchor and range over all blocks: anchor, range, id, score and rank."""
    batches, blocks = shape

    def arrays(rows: pd.DataFrame) -> dict[str, np.ndarray]:
        return {name: np.stack(rows[name]) if rows[name].dtype == object else rows[name].to_numpy() for name in rows.columns}

    def one_block(candidates: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "range", "id", "score"]
        if not len(candidates) or not len(searched):
            return pd.DataFrame({name: [] for name in columns})
        own = arrays(searched.drop(columns=["batch", "block"]))
        found = walk(own, arrays(candidates.drop(columns=["batch", "block"])), centres, same, most)
        anchor, place = np.divmod(found["place"], own["least"].shape[1])
        return pd.DataFrame(dict(zip(columns, (own["id"][anchor], place, found["id"], found["score"].astype(np.int64)), strict=True)))

    def dealt(rows: DataFrame, mine: str, parts: int, other: str, copies: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.withColumn(mine, F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")).withColumn(other, everywhere)

    left = dealt(vectors, "block", blocks, "batch", batches).groupBy("batch", "block")
    right = dealt(anchors, "batch", batches, "block", blocks).groupBy("batch", "block")
    found = left.cogroup(right).applyInPandas(one_block, "anchor long, range int, id long, score long")
    best_first = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives of every anchor and positive of ``vectors(id, label, vector)``.

    Vectors hold whole numbers, so scores, their inner products, are exact; the
    sums must stay below 2**53.  Higher scores come first, ties by least id.  An
    anchor's positives are the first rows of its label with another id; its
    negatives for a positive are the first rows of other labels whose score lies
    in the wanted range of the positive's.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null or a value that is not finite take no part, nor do vectors
    whose length is not the commonest.  Repeated rows count as rows of their own;
    of anchors with one id the least by label and vector is searched.
    """
    rows = saved(usable(vectors.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<double>"))))
    best = F.min(F.struct("label", "vector"))
    anchors = saved(rows.where(is_anchor).groupBy("id").agg(best.alias("own")).select("id", "own.*").toDF(*rows.columns))
    n_anchors = anchors.count()
    if not n_anchors:
        return rows.selectExpr("id anchor_id", "id positive_id", "0 rank", "id negative_id", "0L positive_score", "0L negative_score").limit(0)
    shape = ceil(n_anchors / mining.anchors_per_batch), ceil(rows.count() / mining.candidates_per_block)
    share = min(1.0, mining.fitted_anchors / n_anchors)
    fitted = anchors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("vector").toPandas()
    length = anchors.select(F.size("vector")).first()[0]
    centres = fit_centres(np.array(fitted["vector"].tolist(), float).reshape(-1, length), mining.clusters)

    anyone = anchors.withColumns({"least": F.array(F.lit(float("-inf"))), "greatest": F.array(F.lit(float("inf")))})
    positives = saved(_search(anyone, rows, centres, True, mining.positives, shape))

    # Positive number r + 1 gives range r; where an anchor has fewer, the range accepts nothing.
    score = [F.max(F.when(F.col("rank") == r + 1, F.col("score"))) for r in range(mining.positives)]

    def percent(of: int, otherwise: str) -> Column:
        return F.array(*(F.coalesce(s * of, F.lit(float(otherwise))) for s in score))

    limits = positives.groupBy(F.col("anchor").alias("id")).agg(
        percent(mining.least_percent, "inf").alias("least"), percent(mining.most_percent, "-inf").alias("greatest")
    )
    asked = anchors.join(limits, "id").toDF(*anchors.columns, "least", "greatest")
    negatives = _search(asked, rows, centres, False, mining.negatives, shape)
    known = positives.select(F.col("anchor").alias("a"), (F.col("rank") - 1).alias("r"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(known, (F.col("anchor") == F.col("a")) & (F.col("range") == F.col("r"))).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
