"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic, so tokens are labelled first: words
and word beginnings that occur in toxic documents far more often than chance
allows are toxic there.  That count covers every labelled document.  The random
field learns from such token sequences of a bounded sample how clues on a word
and toxicity of its neighbours combine.  Forward-backward marginals then give
toxic spans, and the most toxic token gives the document its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved
from fleetline.llm.near_duplicates import Forest, link_near_duplicates
from fleetline.llm.text_arrays import NOT_ALPHANUMERIC, Words, chunks, mix, read_words, span_hashes
from fleetline.operators.joins import bounded_broadcast

#: Bytes of a word that count as its beginning.
BEGINNING = 4

#: Copies are told by their sets of words: scattered edits break most longer runs.
VOCABULARY = Forest(words=1)


class Field(NamedTuple):
    """A trained model: toxic clues with their log odds, and the weights of the field."""

    clues: np.ndarray
    odds: np.ndarray
    emission: np.ndarray
    transition: np.ndarray


def _clues(texts: list[str | None]) -> tuple[Words, np.ndarray]:
    """Words of ``texts`` and two clues per word: the word itself and its beginning."""
    words = read_words(texts, NOT_ALPHANUMERIC, lower=True)
    beginnings = span_hashes(words, words.starts, np.minimum(words.starts + BEGINNING, words.ends))
    return words, np.column_stack([words.hashes, mix(beginnings)]).astype(np.int64)


def toxic_clues(labelled: DataFrame) -> pd.DataFrame:
    """Clues of ``labelled(text, toxic)`` that mark toxic documents, with log odds.

    A clue counts if four fifths of its documents are toxic and so many of them
    would turn up by chance for less than one in ten such tables of clues.
    Copies of one document are no independent evidence: all toxic documents of a
    class of near duplicates count as one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy()
            for part in chunks(texts):
                words, clues = _clues(texts[part])
                # Once per document: sort by document and clue.
                owner, clue = np.repeat(words.text, 2), clues.ravel()
                order = np.lexsort((clue, owner))
                owner, clue = owner[order], clue[order]
                new = np.ones(len(clue), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (clue[1:] != clue[:-1])
                kinds, inverse = np.unique(clue[new], return_inverse=True)
                hits = np.bincount(inverse, toxic[part][owner[new]], minlength=len(kinds)).astype(np.int64)
                yield pd.DataFrame({"clue": kinds, "toxic": hits, "n": np.bincount(inverse, minlength=len(kinds))})

    counts = (
        labelled.select("text", F.col("toxic").cast("long").alias("toxic"))
        .mapInPandas(count, "clue long, toxic long, n long")
        .groupBy("clue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where("toxic >= 3 AND toxic >= 0.8 * n")
    )
    toxic_docs = saved(labelled.where("toxic = 1").select("text", F.xxhash64("text").alias("id")))
    classes = saved(link_near_duplicates(toxic_docs, "id", forest=VOCABULARY).select("id", "class_id").distinct())
    independent = classes.select("class_id").distinct().count()
    share = independent / max(1, independent + labelled.where("toxic = 0").count()) or 0.5
    found = counts.withColumn("each", F.log(F.col("toxic") / (F.col("n") * share)))
    least = float(np.log(10 * (found.count() + 1)))
    # Fewer documents are weaker evidence, so no clue that passes by classes is lost here.
    kept = found.where(F.col("toxic") * F.col("each") > least).toPandas().sort_values("clue")
    spread = clue_classes(toxic_docs, classes, kept["clue"].to_numpy(np.int64)).toPandas()
    kept = kept.merge(spread, on="clue").sort_values("clue")
    alone = kept["classes"] / (kept["classes"] + kept["n"] - kept["toxic"])
    kept = kept[(kept["classes"] >= 3) & (alone >= 0.8) & (kept["classes"] * np.log(alone / share) > least)].copy()
    kept["odds"] = np.log((kept["toxic"] + 0.5) / (kept["n"] - kept["toxic"] + 0.5))
    return kept


def clue_classes(docs: DataFrame, classes: DataFrame, known: np.ndarray) -> DataFrame:
    """In how many classes of near duplicates each of the sorted clues ``known`` stands: clue, classes.

    ``classes`` gives the ``class_id`` of every ``id`` of ``docs(text, id)``.
    """

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["class_id"].to_numpy()
            for part in chunks(texts):
                words, clues = _clues(texts[part])
                place, side = np.nonzero(np.isin(clues, known))
                rows = {"clue": clues[place, side], "class_id": ids[part][words.text[place]]}
                yield pd.DataFrame(rows).drop_duplicates()

    return (
        docs.join(bounded_broadcast(classes, 1_000_000), "id")
        .select("text", "class_id")
        .mapInPandas(present, "clue long, class_id long")
        .distinct()
        .groupBy("clue")
        .agg(F.count("*").alias("classes"))
    )


def _features(clues: np.ndarray, known: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Per token: one, the log odds of the word and those of its beginning."""
    out = np.ones((len(clues), 3))
    if not len(known):
        out[:, 1:] = 0
        return out
    place = np.minimum(np.searchsorted(known, clues), len(known) - 1)
    out[:, 1:] = np.where(known[place] == clues, odds[place], 0.0)
    return out


def _sweep(steps: np.ndarray) -> np.ndarray:
    """Row vectors after each 2x2 matrix of a chain, scaled to sum 1.

    The chain is cut into stretches that advance side by side: first their
    products, then the vector that enters each, then all vectors inside.
    """
    length = int(np.sqrt(len(steps))) + 1
    count = -(-len(steps) // length)
    padded = np.tile(np.eye(2), (count * length, 1, 1))
    padded[: len(steps)] = steps
    stretches = padded.reshape(count, length, 2, 2)
    product = stretches[:, 0]
    for i in range(1, length):
        product = product @ stretches[:, i]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    entering = np.empty((count, 2))
    vector = np.array([0.5, 0.5])
    for i in range(count):
        entering[i] = vector
        vector = vector @ product[i]
        vector = vector / vector.sum()
    out = np.empty((count, length, 2))
    for i in range(length):
        entering = np.einsum("bi,bij->bj", entering, stretches[:, i])
        entering /= entering.sum(axis=1, keepdims=True)
        out[:, i] = entering
    return out.reshape(-1, 2)[: len(steps)]


def marginals(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state per token, and of each pair of states with the token before.

    All texts form one chain; where ``first`` marks the beginning of a text, the
    state before has no influence.
    """
    if not len(scores):
        return np.empty(0), np.empty((0, 2, 2))
    emission = np.column_stack([np.zeros(len(scores)), np.clip(scores, -30, 30)])
    steps = np.exp(np.where(first[:, None, None], 0.0, transition) + emission[:, None, :])
    forward = _sweep(steps)
    # Backwards the same chain is read with its matrices transposed.
    backward = np.full_like(forward, 0.5)
    backward[:-1] = _sweep(steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    before = np.vstack([[0.5, 0.5], forward[:-1]])
    pairs = before[:, :, None] * steps * backward[:, None, :]
    return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def train_field(labelled: DataFrame, sample: int = 400, steps: int = 60) -> Field:
    """A field from ``labelled(text, toxic)``.

    Clues come from all rows; the weights are fitted on ``sample`` documents,
    half of them toxic if there are as many, chosen by a hash of their text.
    """
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    known = toxic_clues(rows)
    clues, odds = known["clue"].to_numpy(np.int64), known["odds"].to_numpy(float)
    order = F.xxhash64("text")
    chosen = [rows.where(F.col("toxic") == kind).orderBy(order).limit(sample // 2).toPandas() for kind in (0, 1)]
    taken = pd.concat(chosen)
    words, found = _clues(taken["text"].tolist())
    features = _features(found, clues, odds)
    emission, transition = np.array([-4.0, 0.5, 0.5]), np.zeros((2, 2))
    if len(features):
        first = np.diff(words.text, prepend=-1) > 0
        truth = (features[:, 1:].max(axis=1) > 0) & (taken["toxic"].to_numpy()[words.text] == 1)
        state, inner = truth.astype(int), ~first
        seen = np.zeros((2, 2))
        np.add.at(seen, (np.roll(state, 1)[inner], state[inner]), 1)
        speed = 1.0
        square_e, square_t = np.full(3, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(steps):
            toxic, pairs = marginals(features @ emission, first, transition)
            # Gradients of the log likelihood with a mild pull towards zero.
            slope_e = features.T @ (truth - toxic) - 0.1 * emission
            slope_t = seen - pairs[inner].sum(axis=0) - 0.1 * transition
            square_e, square_t = square_e + slope_e**2, square_t + slope_t**2
            emission = emission + speed * slope_e / np.sqrt(square_e)
            transition = transition + speed * slope_t / np.sqrt(square_t)
    return Field(clues, odds, emission, transition)


def score_toxicity(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``toxicity``: score and spans.

    ``score`` is the greatest marginal of any token, 0 for texts without words.
    ``spans`` lists start and end of toxic runs in characters of the text.  An
    existing column named toxicity is replaced.
    """

    @F.pandas_udf("score double, spans array<struct<start: long, end: long>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            for part in chunks(texts):
                words, clues = _clues(texts[part])
                first = np.diff(words.text, prepend=-1) > 0
                toxic, _ = marginals(_features(clues, field.clues, field.odds) @ field.emission, first, field.transition)
                np.maximum.at(scores, part.start + words.text, toxic)
                marked = np.flatnonzero(toxic >= 0.5)
                if not len(marked):
                    continue
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                joins = (np.diff(marked) == 1) & ~first[marked[1:]]
                heads, tails = marked[np.r_[True, ~joins]], marked[np.r_[~joins, True]]
                for head, tail in zip(heads, tails, strict=True):
                    origin = chars[words.text_starts[words.text[head]]]
                    spans[part.start + words.text[head]].append(
                        {"start": int(chars[words.starts[head]] - origin), "end": int(chars[words.ends[tail]] - origin)}
                    )
            yield pd.DataFrame({"score": scores, "spans": spans})

    return docs.withColumn("toxicity", score(text))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and toxic label (0 or 1) of the labelled documents; of several labels the greatest counts."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.join(bounded_broadcast(known, 1_000_000), "doc_id").select("text", "toxic")
