"""Quality rules whose limits follow each language and source.

Two fixed rules catch texts that are too short or that mostly repeat
themselves.  All other limits adapt: for every measure, a quantile sketch per
language and source gives the quartiles of its documents, and a document is
rejected only far outside them.  The sketch counts values in buckets whose
bounds grow by a constant factor, so sketches merge by adding counts, give the
same result in any order, and hold a quantile to within ``accuracy``.

Defined cases: a null or blank text has no words and fails the length rule.
Documents with a null language or source form groups of their own.  Groups with
fewer than ``min_documents`` use the merged sketch of their language, and
languages that are as small use the merged sketch of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetline.llm.lineage import saved
from fleetline.llm.text_arrays import WHITE_SPACE, chunks, mix, read_words, span_hashes, windows
from fleetline.operators.joins import bounded_broadcast

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_LINE_FEED = np.isin(np.arange(256), [0x0A])


@dataclass(frozen=True)
class Measure:
    """One adaptive rule.

    ``least_spread`` is the smallest distance between quartiles to assume, so
    that a group whose documents all look alike still tolerates some variety.
    """

    name: str
    value: str
    least_spread: float


MEASURES = (
    Measure("word_length", "word_chars / n_words", 1.0),
    Measure("symbol_share", "n_symbols / n_words", 0.05),
    Measure("repeated_lines", "n_dup_lines / n_words", 0.02),
    Measure("repeated_words", "n_repeat_words / n_words", 0.1),
)


def _counts(texts: list[str | None]) -> np.ndarray:
    """The columns of ``COUNTS`` for each text."""
    words = read_words(texts, WHITE_SPACE)
    n = len(texts)

    def per_text(text: np.ndarray) -> np.ndarray:
        return np.bincount(text, minlength=n)[:n]

    # Continuation bytes of UTF-8 are no characters of their own.
    heads = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = np.bincount(words.text, heads[words.ends] - heads[words.starts], minlength=n)[:n]
    symbols = per_text(np.searchsorted(words.text_starts, np.flatnonzero(_SYMBOLS[words.data]), "right") - 1)

    breaks = np.flatnonzero(_LINE_FEED[words.data])
    begins = np.concatenate([[0], breaks[:-1] + 1])
    used = np.searchsorted(words.starts, breaks) > np.searchsorted(words.starts, begins)
    begins, breaks = begins[used], breaks[used]
    line_text = np.searchsorted(words.text_starts, begins, "right") - 1
    keys = mix(span_hashes(words, begins, breaks) + line_text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    repeated_lines = per_text(line_text) - per_text(line_text[first])

    hashes, starts = windows(words, 3)
    keys = mix(hashes + words.text[starts].astype(np.uint64))
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[count[inverse] > 1]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.column_stack([per_text(words.text), chars, symbols, repeated_lines, per_text(words.text[covered])])


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Word, symbol and repetition counts of whole texts."""
    for batch in batches:
        texts = [t if isinstance(t, str) else None for t in batch]
        parts = [_counts(texts[part]) for part in chunks(texts)]
        rows = np.concatenate(parts) if parts else np.empty((0, len(COUNTS)))
        yield pd.DataFrame(rows.astype(np.int64), columns=list(COUNTS))


# Filters on the counts would otherwise have Spark count every text once more, in further Python workers.
text_counts = text_counts.asNondeterministic()


def fails_base_rules() -> Column:
    """Fewer than 50 words, or over half of the words in repeated 3-word runs."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def quantile_sketches(counted: DataFrame, accuracy: float = 0.01) -> DataFrame:
    """Bucket counts per language, source and measure over documents that pass the base rules."""
    factor = math.log((1 + accuracy) / (1 - accuracy))
    values = F.array(*(F.struct(F.lit(m.name).alias("measure"), F.expr(m.value).alias("value")) for m in MEASURES))
    return (
        counted.where(~fails_base_rules())
        .select("lang", "source", F.inline(values))
        .withColumn("bucket", F.when(F.col("value") > 0, F.ceil(F.log("value") / factor)))
        .groupBy("lang", "source", "measure", "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("value", F.coalesce(F.exp(F.col("bucket") * factor) * (1 - accuracy), F.lit(0.0)))
    )


def _quartiles(sketches: DataFrame, group: list[str], suffix: str) -> DataFrame:
    """Quartiles per group and measure, from merged bucket counts."""
    merged = sketches.groupBy(*group, "measure", "value").agg(F.sum("n").alias("n"))
    within = Window.partitionBy(*group, "measure")
    below = F.sum("n").over(within.orderBy("value"))
    ranked = merged.withColumn("up_to", below).withColumn("total", F.sum("n").over(within))
    return ranked.groupBy(*group, "measure").agg(
        F.min(F.expr("CASE WHEN up_to >= 0.25 * total THEN value END")).alias(f"low{suffix}"),
        F.min(F.expr("CASE WHEN up_to >= 0.75 * total THEN value END")).alias(f"high{suffix}"),
        F.max("total").alias(f"n{suffix}"),
    )


def adaptive_limits(counted: DataFrame, distance: float = 4.0, min_documents: int = 100) -> DataFrame:
    """One row per language and source with the least and greatest value of every measure.

    Limits lie ``distance`` times the quartile spread outside the quartiles.
    """
    sketches = saved(quantile_sketches(counted))
    own = _quartiles(sketches, ["lang", "source"], "")
    by_language = _quartiles(sketches, ["lang"], "_lang").withColumnsRenamed({"lang": "l", "measure": "m"})
    overall = _quartiles(sketches, [], "_all").withColumnRenamed("measure", "k")
    few, few_lang = F.col("n") < min_documents, F.col("n_lang") < min_documents

    def pick(name: str) -> Column:
        return F.when(few & few_lang, F.col(f"{name}_all")).when(few, F.col(f"{name}_lang")).otherwise(F.col(name))

    spreads = F.create_map(*(F.lit(x) for m in MEASURES for x in (m.name, m.least_spread)))
    limits = (
        own.join(by_language, F.col("lang").eqNullSafe(F.col("l")) & (F.col("measure") == F.col("m")))
        .join(overall, F.col("measure") == F.col("k"))
        .select("lang", "source", "measure", pick("low").alias("low"), pick("high").alias("high"))
        .withColumn("reach", distance * F.greatest(F.col("high") - F.col("low"), spreads[F.col("measure")]))
    )
    return saved(
        limits.groupBy("lang", "source").agg(
            *(
                F.max(F.when(F.col("measure") == m.name, edge)).alias(f"{m.name}_{side}")
                for m in MEASURES
                for side, edge in (("least", F.col("low") - F.col("reach")), ("most", F.col("high") + F.col("reach")))
            )
        )
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``quality``: the counts, ``base_failed`` and ``kept``.

    Needs columns text, lang and source; all other columns pass through.  An
    existing column named quality is replaced.  The limits come from all
    documents; the texts are read once for them and once for the verdicts.
    """
    counted = docs.select("lang", "source", text_counts("text").alias("c")).select("lang", "source", "c.*")
    limits = adaptive_limits(counted)
    table = limits.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*limits.columns).alias("_limits")
    )
    joined = docs.withColumn("quality", text_counts("text")).join(
        bounded_broadcast(table, 200_000),
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    # Names inside the two structs, so that no column of docs can clash.
    inside = F.lit(True)
    for m in MEASURES:
        top, bottom = m.value.split(" / ")
        value = F.col(f"quality.{top}") / F.nullif(F.col(f"quality.{bottom}"), F.lit(0))
        inside &= value.between(F.col(f"_limits.{m.name}_least"), F.col(f"_limits.{m.name}_most"))
    words, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (words < 50) | (100 * repeated > 50 * words)
    verdict = F.struct("quality.*", failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))
    return joined.withColumn("quality", verdict).select(*dict.fromkeys([*docs.columns, "quality"]))
