"""Benchmark passages inside training texts, found by winnowing.

A text's fingerprints are the least n-gram hash of every sliding window.  Two
texts that share a long enough run of words share the fingerprints of that run,
wherever it stands, so joining the fingerprints of both sides misses nothing.
Around each shared fingerprint the full passages are then compared word by word.

All work on rows is done by SQL functions.  Results are found per text, keyed by
a digest, so that copies of a text need no identity of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved
from fleetline.operators.joins import bounded_broadcast

#: What parts words once A-Z are folded: all ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A fingerprint is one long: the hash above, the word position in the low bits.
_POSITION_BITS = 30
_PAST_END = (1 << 63) - 1


def words(text: Column) -> Column:
    """Words of a text with A-Z folded; an empty array for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def fingerprints(rows: DataFrame, length: int) -> DataFrame:
    """``rows(key, words)`` as one row per fingerprint: key, print, position.

    Any ``length`` equal words in two texts give both an equal ``print`` at the
    same place of those words.  Texts are read in strides of as many words as a
    window has n-grams, with plain column expressions that Spark compiles; array
    functions with lambdas take many times longer.
    """
    gram = (length + 1) // 2
    window = length - gram + 1
    strides = F.sequence(F.lit(0), F.size("words"), F.lit(window))
    # Nothing here is ever null, which keeps the compiled code small enough for
    # the JVM to optimise; places past the end hold a value above all hashes.
    word = [F.xxhash64(F.get("words", F.col("at") + i)).alias(f"w{i}") for i in range(2 * window + gram - 2)]
    grams = [
        F.when(
            F.col("at") + i <= F.col("last"),
            F.shiftleft(F.xxhash64(*(f"w{i + j}" for j in range(gram))), _POSITION_BITS).bitwiseOR(
                (F.col("at") + i + 1).cast("long")
            ),
        )
        .otherwise(F.lit(_PAST_END))
        .alias(f"g{i}")
        for i in range(2 * window - 1)
    ]

    def least(names: list[str]) -> Column:
        return F.least(*names) if len(names) > 1 else F.col(names[0])

    minima = F.array(*(least([f"g{i + j}" for j in range(window)]) for i in range(window)))
    # The outer form keeps Spark from splitting the texts twice to skip empty ones.
    return (
        rows.select("key", "words", F.explode_outer(strides).alias("at"))
        .select("key", "at", (F.size("words") - gram).alias("last"), *word)
        .select("key", *grams)
        .select("key", F.explode_outer(F.array_distinct(minima)).alias("g"))
        .where(F.col("g") != _PAST_END)
        .select(
            "key",
            F.shiftright("g", _POSITION_BITS).alias("print"),
            F.col("g").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int").alias("position"),
        )
    )


def _passages(rows: DataFrame, length: int, starts: Column) -> DataFrame:
    """``rows`` with one row per passage of ``length`` words: start and passage."""
    return rows.withColumn("start", F.explode(starts)).withColumn(
        "passage", F.array_join(F.slice("words", F.col("start"), length), " ")
    )


def _find_runs(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words that texts share with items: key, item, start, length."""
    gram = (length + 1) // 2
    item_prints = fingerprints(items.select(F.col("item").alias("key"), "words"), length).select("print").distinct()
    item_passages = saved(
        _passages(items, length, F.sequence(F.lit(1), F.size("words") - length + 1)).select("passage", "item").distinct()
    )
    places = saved(
        fingerprints(texts.select("key", words(F.col("text")).alias("words")), length)
        .join(bounded_broadcast(saved(item_prints), 2_000_000), "print")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_set("position").alias("positions"))
    )
    candidates = (
        texts.join(bounded_broadcast(places, 200_000), F.col("key") == F.col("_key"))
        .dropDuplicates(["key"])
        .select("key", words(F.col("text")).alias("words"), "positions")
        .where(F.size("words") >= length)
    )
    # Every run that could hold a shared n-gram.
    around = F.transform(
        "positions",
        lambda p: F.sequence(F.greatest(p + gram - length, F.lit(1)), F.least(p, F.size("words") - length + 1)),
    )
    return (
        _passages(candidates, length, F.array_distinct(F.flatten(around)))
        .select("key", "start", "passage")
        .join(bounded_broadcast(item_passages, 500_000), "passage")
        .select("key", "item", "start", F.lit(length).alias("length"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str, item: str, window: int) -> DataFrame:
    """Hits per distinct text: key, n_hit and the item ids found.

    Looks for every run of ``window`` words of an item and for whole items that
    are shorter.  Only texts with a hit have a row.
    """
    texts = docs.select(F.md5(F.col(text).cast("binary")).alias("key"), F.col(text).alias("text"))
    items = saved(
        benchmark.select(F.col(item).cast("string").alias("item"), words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    # At most ``window`` different lengths.
    lengths = [row.length for row in items.select("length").distinct().orderBy("length").collect()]
    if not lengths:
        return texts.limit(0).selectExpr("key", "0L AS n_hit", "array('') AS items")
    found = reduce(DataFrame.union, [_find_runs(texts, items.where(F.col("length") == n), n) for n in lengths])
    run_words = F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))
    return saved(
        found.groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"), F.collect_set("item").alias("items"))
        .select(
            "key",
            F.size(F.array_distinct(F.flatten(run_words))).cast("long").alias("n_hit"),
            F.array_sort("items").alias("items"),
        )
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = 13
) -> DataFrame:
    """``docs`` with a struct ``overlap``: n_words, n_hit, items and contaminated.

    A word is hit if it lies in a run of ``window`` words that an item also has,
    or in an occurrence of a whole shorter item.  A document is contaminated if
    at least a twentieth of its words are hit.  Null and wordless texts have no
    hits, and benchmark rows without words match nothing.  An item without an id
    marks words but is not listed.  An existing column named overlap is replaced.
    """
    hits = bounded_broadcast(benchmark_hits(docs, benchmark, text, item, window), 500_000).select(
        F.struct("key", "n_hit", "items").alias("_hits")
    )
    key = F.md5(F.col(text).cast("binary"))
    n_words = F.size(words(F.col(text))).cast("long")
    n_hit = F.coalesce("_hits.n_hit", F.lit(0).cast("long"))
    overlap = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("_hits.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
    )
    joined = docs.join(hits, key == F.col("_hits.key"), "left")
    return joined.withColumn("overlap", overlap).select(*dict.fromkeys([*docs.columns, "overlap"]))
