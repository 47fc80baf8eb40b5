"""Similarity join of texts on the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest.  Every tree is a trie of labels, each a
sequence of min-hashes, and texts meet at the nodes that their labels share.  The
search begins at full labels, where hardly any but similar texts meet.  What it
finds there tells how similar the links of this corpus are, and so how many of
them it missed; prefixes are shortened until the expected recall is met.  Tight
copies need long prefixes only, links near the threshold need shorter ones.
Texts that meet are then compared exactly.

Copies and groups of near copies may hold a large part of all texts, so no step
lists the pairs of a group:

* texts with equal n-gram sets are one representative from the start;
* within a group, pairs are compared in blocks, spread over tasks; a task returns
  link counts and a spanning forest, whose size is that of its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.components import connected_components
from fleetline.llm.lineage import saved
from fleetline.llm.text_arrays import NOT_ALPHANUMERIC, chunks, mix, read_words, windows
from fleetline.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class Forest:
    """Shape of the LSH forest, and the similarity and share of links it has to find."""

    words: int = 5
    threshold: float = 0.8
    trees: int = 20
    depth: int = 8
    recall: float = 0.9975
    # Candidates whose estimated similarity lies this far below the threshold
    # are dropped before the exact comparison; five standard errors.
    margin: float = 0.17

    def meeting(self, similarity: np.ndarray, length: int) -> np.ndarray:
        """How likely texts of some similarity share a prefix of ``length`` in any tree."""
        return 1 - (1 - similarity**length) ** self.trees

    def prefix(self, similarity: np.ndarray, found: np.ndarray, length: int) -> int:
        """The longest prefix, at most ``length``, that meets the wanted recall.

        ``found`` counts the links of each ``similarity`` that prefixes of
        ``length`` have found; each stands for those like it that were missed.
        One link at the threshold is always expected, found or not.
        """
        similarity = np.append(similarity, self.threshold)
        links = np.append(found / self.meeting(similarity[:-1], length), 1)
        while length > 1 and links @ self.meeting(similarity, length) < self.recall * links.sum():
            length -= 1
        return length


def shingles(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text and where each text's hashes begin.

    Words are runs of letters and digits, A-Z folded.  A text with fewer than
    ``n`` words, but not none, has one n-gram of all its words.
    """
    words = read_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes, first = windows(words, n)
    owner = words.text[first]
    n_words = np.bincount(words.text, minlength=len(texts))
    short = np.flatnonzero((n_words > 0) & (n_words < n))
    begins = np.searchsorted(words.text, short)
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        here = n_words[short] > k
        whole[here] = mix(whole[here] + words.hashes[begins[here] + k])
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _signatures(texts: list[str | None], forest: Forest) -> pd.DataFrame:
    """Set digest and min-hash signature, the labels of all trees in a row; null without words."""
    hashes, begins = shingles(texts, forest.words)
    filled = np.flatnonzero(begins[1:] > begins[:-1])
    digest, signature = (np.full(len(texts), None, object) for _ in range(2))
    if len(filled):
        starts = begins[filled]
        sums = np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes), starts)
        seeds = mix(np.arange(1, 2 * forest.trees * forest.depth + 1, dtype=np.uint64)).reshape(2, -1)
        least = np.empty((len(filled), seeds.shape[1]), np.uint32)
        for i, (factor, shift) in enumerate(seeds.T):
            values = ((hashes * (factor | np.uint64(1)) + shift) >> np.uint64(32)).astype(np.uint32)
            least[:, i] = np.minimum.reduceat(values, starts)
        for i, row in enumerate(filled):
            digest[row] = sums[0][i].tobytes() + sums[1][i].tobytes()
            signature[row] = least[i].tobytes()
    return pd.DataFrame({"digest": digest, "signature": signature})


def _in_blocks(members: DataFrame, group: str, size: Column, most: int) -> DataFrame:
    """Every member once for each pair of blocks (``low``, ``high``) it belongs to.

    A group gets as many blocks as its total ``size`` needs to stay below
    ``most`` each; a group in one block has the pair (0, 0) only.
    """
    totals = members.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_size"))
    blocks = F.ceil(F.col("_size") / most).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int")
    return (
        members.join(totals.select("_group", blocks.alias("_blocks")), F.col(group) == F.col("_group"))
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
        .drop("_group", "_blocks", "_other")
    )


def _compare(members: DataFrame, group: str, similar: Callable) -> DataFrame:
    """Runs ``similar(rows)`` on the members of every pair of blocks of every group.

    ``similar`` gets the pandas rows of one pair and returns a matrix that tells
    which rows are linked, and a number for each row.  The result has, for every
    linked row, its number of links inside the pair of blocks, the least row of
    its connected part and that number as ``weakest``.
    """

    def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups arrive sorted; one that a batch cuts waits for its rest."""
        waiting: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            keys = batch[[group, "low", "high"]].to_numpy()
            if not len(keys):
                continue
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if last is not None and (keys[0] != last).any():
                yield pd.concat(waiting)
                waiting = []
            last = keys[-1]
            edges = [0, *cuts, len(batch)]
            for begin, end in zip(edges[:-2], edges[1:-1], strict=True):
                yield pd.concat([*waiting, batch.iloc[begin:end]]) if waiting else batch.iloc[begin:end]
                waiting = []
            waiting.append(batch.iloc[edges[-2] :])
        if waiting:
            yield pd.concat(waiting)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            if len(rows) < 2:
                continue
            linked, weakest = similar(rows)
            np.fill_diagonal(linked, False)
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                block = rows["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            degree = linked @ rows["copies"].to_numpy()
            reps = rows["rep"].to_numpy()
            # Spread the least rep along links until nothing changes.
            least = reps.copy()
            while True:
                around = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
                lower = np.minimum(least, around)
                if (lower == least).all():
                    break
                least = lower
            found = degree > 0
            yield pd.DataFrame(
                {"a": reps[found], "b": least[found], "links": degree[found], "weakest": weakest[found]}
            )

    keys = [group, "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        run, "a long, b long, links long, weakest long"
    )


def _nodes(texts: DataFrame, forest: Forest, length: int) -> DataFrame:
    """``texts(rep, near)`` that meet others at ``length`` steps below a root: rep and node.

    Texts with the same ``near`` are known to be connected, so nodes that hold
    no others are left out.  A set of texts that meets in several trees counts once.
    """
    width = 4 * forest.depth
    paths = [
        F.xxhash64(F.lit(tree), F.substring("signature", tree * width + 1, 4 * length)) for tree in range(forest.trees)
    ]
    met = texts.select("rep", "near", F.explode(F.array(*paths)).alias("node"))
    kept = (
        met.groupBy("node")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("sum"),
            (F.min("near") < F.max("near")).alias("open"),
        )
        .where("open")
        .groupBy("n", "sum")
        .agg(F.min("node").alias("kept"))
    )
    return met.join(kept, F.col("node") == F.col("kept")).select("rep", "node")


def candidate_edges(reps: DataFrame, forest: Forest) -> DataFrame:
    """Edges (a, b) that connect all texts of ``reps(rep, copies, signature)`` that may be similar."""
    values = forest.trees * forest.depth
    least_equal = (forest.threshold - forest.margin) * values

    def estimated(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Pairs to compare exactly, and the equal min-hashes of each row's least similar partner."""
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), -1)
        equal = np.zeros((len(rows), len(rows)), np.uint16)
        for column in signatures.T:
            equal += column[:, None] == column[None, :]
        partners = np.where(equal >= forest.threshold * values, equal, np.uint16(values))
        return equal >= least_equal, partners.min(axis=1)

    signed = reps.select("rep", "copies", "signature")
    texts, length, edges = reps.select("rep", "signature", F.col("rep").alias("near")), forest.depth, None
    while True:
        members = _in_blocks(_nodes(texts, forest, length).join(signed, "rep"), "node", F.lit(1), 1000)
        found = saved(_compare(members, "node", estimated).select("a", "b", "weakest"))
        edges = found if edges is None else edges.union(found)
        # One row for each number of equal min-hashes.
        links = (
            edges.where(F.col("weakest") < values).groupBy("a").agg(F.min("weakest").alias("equal")).groupBy("equal").count()
        ).collect()
        similarity = np.array([row["equal"] / values for row in links])
        wanted = forest.prefix(similarity, np.array([row["count"] for row in links]), length)
        if wanted == length:
            return edges.select("a", "b")
        length = wanted
        near = edges.groupBy(F.col("a").alias("rep")).agg(F.min("b").alias("near"))
        texts = signed.join(near, "rep", "left").select("rep", "signature", F.coalesce("near", "rep").alias("near"))


def link_near_duplicates(docs: DataFrame, identity: str, text: str = "text", forest: Forest = Forest()) -> DataFrame:
    """One row per document: ``identity``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose similarity is at least the
    threshold, copies included.  ``class_id`` is the least identity in the same
    class, where linked documents share a class.  ``identity`` must be an
    integer column; every row is a document, even if its identity repeats that
    of another row or is null.  Documents without words (null, empty,
    punctuation only) are linked to none.
    """
    return _classify(docs, identity, text, forest).drop("place", "first")


def keep_one_of_each(docs: DataFrame, identity: str, text: str = "text", forest: Forest = Forest()) -> DataFrame:
    """``docs`` with one document of every class of near duplicates.

    The document with the least identity stays, once if its row is repeated.  Of
    several with that identity, or if all lack one, the least hash of the text
    decides.  Documents without near duplicates all stay.
    """
    classes = _classify(docs, identity, text, forest).where("n_links > 0")
    linked = saved(
        classes.groupBy(F.col(identity).alias("_id"), F.col("place").alias("_place")).agg(
            F.min("first").alias("_first"), F.count("*").alias("_rows")
        )
    )

    def matching(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
        same = F.col(identity).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_place"))
        return rows.join(bounded_broadcast(chosen, 1_000_000), same, how)

    unrepeated = matching(docs, linked.where("NOT _first OR _rows > 1"), "left_anti")
    repeated = linked.where("_first AND _rows > 1")
    if repeated.isEmpty():
        return unrepeated
    return unrepeated.union(matching(docs, repeated, "left_semi").dropDuplicates([identity, text]))


def _classify(docs: DataFrame, identity: str, text: str, forest: Forest) -> DataFrame:
    """The rows of ``link_near_duplicates`` with ``place`` and ``first``.

    ``place`` is the hash of the text; ``first`` marks the row of each class with
    the least identity and place, and its exact repeats.
    """

    @F.pandas_udf("digest binary, signature binary")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            yield pd.concat([_signatures(texts[part], forest) for part in chunks(texts)] or [_signatures([], forest)])

    # Texts are told apart by a hash of their own, since identities may repeat.
    place = F.xxhash64(text)
    keyed = saved(
        docs.select(F.col(identity).cast("long").alias("id"), place.alias("place"), signatures(text).alias("s")).select(
            "id", "place", "s.*"
        )
    )
    reps = saved(
        keyed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("place").alias("rep"),
            F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "place")).alias("least"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
    )

    clusters = saved(connected_components(candidate_edges(reps, forest)))

    # Exact comparison inside each candidate cluster.
    @F.pandas_udf("binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = list(batch), []
            for part in chunks(texts):
                hashes, begins = shingles(texts[part], forest.words)
                out += [hashes[i:j].tobytes() for i, j in zip(begins[:-1], begins[1:], strict=True)]
            yield pd.Series(out, dtype=object)

    def exact(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        lists = [np.frombuffer(s, np.uint64) for s in rows["grams"]]
        sizes = np.array([len(x) for x in lists])
        owner = np.repeat(np.arange(len(lists)), sizes)
        _, column, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(lists), len(lists)), np.float32)
        width = 4096
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            part = slice(*np.searchsorted(column, [begin, begin + width]))
            held = np.zeros((len(lists), width), np.float32)
            held[owner[part], column[part] - begin] = 1
            common += held @ held.T
        linked = common >= forest.threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        return linked, sizes

    chosen = bounded_broadcast(clusters.select(F.col("node").alias("rep"), "component"), 500_000)
    wanted = docs.select(place.alias("rep"), F.col(text).alias("_text")).join(chosen, "rep")
    grams = (
        wanted.dropDuplicates(["rep"])
        .select("rep", "component", sets("_text").alias("grams"))
        .join(reps.select("rep", "copies"), "rep")
    )
    weight = F.greatest(F.lit(4000), F.octet_length("grams"))
    verified = saved(_compare(_in_blocks(grams, "component", weight, 4_000_000), "component", exact))

    classes = connected_components(verified.select("a", "b")).withColumnRenamed("node", "rep")
    links = verified.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    members = saved(
        reps.select("digest", "rep", "least", "copies")
        .join(classes, "rep", "left")
        .join(links, "rep", "left")
        .where("links IS NOT NULL OR copies > 1")
        .select(
            F.col("digest").alias("_digest"),
            F.coalesce("component", "rep").alias("component"),
            "least",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
        )
    )
    names = members.groupBy("component").agg(F.min("least").alias("class"))
    linked = saved(members.join(names, "component").select("_digest", "class", "n"))
    linked = bounded_broadcast(linked, 500_000)
    return keyed.join(linked, F.col("digest") == F.col("_digest"), "left").select(
        F.col("id").alias(identity),
        "place",
        F.coalesce("class.id", "id").alias("class_id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        (F.col("id").eqNullSafe(F.col("class.id")) & (F.col("place") == F.col("class.place"))).alias("first"),
    )
