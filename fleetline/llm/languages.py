"""Languages of a text as a mixture, estimated from character n-grams.

Training counts the 3-grams of all labelled texts per language.  A text is then
cut into short pieces; expectation-maximisation finds the shares of the
languages that explain the pieces best.  Every further language must raise the
likelihood by more than its penalty, so that chance likeness adds none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text_arrays import chunks, mix

#: 3-grams are hashed into so many buckets, which bounds the model per language.
BUCKETS = 1 << 15
PIECE = 24
STEPS = 12


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """3-gram buckets of all texts, each padded with a space, and where each text starts."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(text) for text in padded])
    hashed = mix(codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)) % np.uint64(BUCKETS)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = inside[ends - 2] = False
    starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))
    return hashed.astype(np.int64)[inside[:-2]], starts


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log probability of every 3-gram bucket per language, from all labelled rows.

    Counts are summed by Spark; what reaches the driver is ``BUCKETS`` numbers
    per language.  Rows without text or language teach nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                for part in chunks(texts):
                    found = np.bincount(_grams(texts[part])[0], minlength=BUCKETS)
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"lang": name, "bucket": used, "n": found[used]})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    counts = (
        labelled.mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    model = {}
    for name, rows in sorted(counts.groupby("lang")):
        smoothed = np.full(BUCKETS, 0.5)
        smoothed[rows["bucket"]] += rows["n"]
        model[name] = np.log(smoothed / smoothed.sum()).astype(np.float32)
    return model


def _shares(likely: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages per text and the log likelihood they reach.

    ``likely`` holds piece likelihoods relative to the best language; ``starts``
    says where the pieces of each text begin.
    """
    sizes = np.diff(np.append(starts, len(likely)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        parts = likely * shares[owner] + 1e-300
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts) / sizes[:, None] * allowed
        shares /= shares.sum(axis=1, keepdims=True)
    reached = np.log((likely * shares[owner]).sum(axis=1) + 1e-300)
    return shares, np.add.reduceat(reached, starts)


def mixture(texts: list[str], table: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Share of every language (a row of ``table`` each) in every text."""
    grams, begins = _grams(texts)
    sizes = np.diff(np.append(begins, len(grams)))
    pieces = -(-sizes // PIECE)
    starts = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    within = np.arange(pieces.sum()) - np.repeat(starts, pieces)
    cuts = np.repeat(begins, pieces) + within * PIECE
    logs = np.column_stack([np.add.reduceat(row[grams], cuts) for row in table]).astype(np.float64)
    likely = np.exp(logs - logs.max(axis=1, keepdims=True))

    shares, _ = _shares(likely, starts, np.ones((len(texts), len(table))))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best = np.full(len(texts), -np.inf)
    for size in range(1, len(table) + 1):
        tried, reached = _shares(likely, starts, (rank < size).astype(float))
        # Each language costs a share of its own, priced by the number of pieces.
        value = reached - penalty * (size - 1) * np.log(pieces + 1)
        better = value > best
        if not better.any():
            break
        best[better], shares[better] = value[better], tried[better]
    return shares


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with a struct ``languages``: the main language, its share and all shares.

    ``shares`` maps the chosen languages to their parts.  A text that is null or
    has no letter is ``und`` with share 0, as is every text if the model is
    empty.  An existing column named languages is replaced.
    """
    names = list(model)
    table = np.stack([model[name] for name in names]) if names else np.empty((0, BUCKETS))

    @F.pandas_udf("main string, share double, shares map<string, double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            main, share, shares = ["und"] * len(batch), np.zeros(len(batch)), [{} for _ in range(len(batch))]
            known = [i for i, t in enumerate(batch) if names and isinstance(t, str) and any(map(str.isalpha, t))]
            texts = [batch.iloc[i] for i in known]
            for part in chunks(texts):
                for i, row in zip(known[part], mixture(texts[part], table), strict=True):
                    top = int(row.argmax())
                    main[i], share[i] = names[top], min(1.0, row[top])
                    shares[i] = {names[k]: float(row[k]) for k in np.flatnonzero(row > 0)}
            yield pd.DataFrame({"main": main, "share": share, "shares": shares})

    return docs.withColumn("languages", identify(text))
