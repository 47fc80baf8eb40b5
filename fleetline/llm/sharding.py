"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered without gaps in an order that depends on their content only.
A Feistel network permutes the numbers: it is a bijection on the next larger
power of four, and a number that lands outside the table is sent through again
until it lands inside.  The permuted number gives shard and slot by division,
so where any row goes, and which row sits in any slot, can be computed without
looking at the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved
from fleetline.llm.text_arrays import mix

ROUNDS = 6


def _half_bits(size: int) -> np.uint64:
    return np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))


def _network(values: np.ndarray, bits: np.uint64, seed: int, backwards: bool) -> np.ndarray:
    mask = (np.uint64(1) << bits) - np.uint64(1)
    left, right = values >> bits, values & mask
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(ROUNDS + 1))
    if backwards:
        for key in keys[::-1]:
            left, right = right ^ (mix(left ^ key) & mask), left
    else:
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
    return left << bits | right


def permute(values: np.ndarray, size: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Where numbers 0 to ``size`` - 1 go, or where they came from if ``backwards``."""
    out = np.asarray(values).astype(np.uint64)
    bits = _half_bits(size)
    outside = np.ones(len(out), bool)
    while outside.any():
        out[outside] = _network(out[outside], bits, seed, backwards)
        outside = out >= size
    return out.astype(np.int64)


def number_rows(rows: DataFrame, by: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``_row`` from 0 and the number of rows.

    The order is that of a hash of the columns ``by``, then of the columns.
    Hash ranges are counted first and numbered in parallel.  Rows that agree on
    all of ``by`` take neighbouring numbers in any order.
    """
    place = F.xxhash64(*by)
    total = rows.count()
    # About a million rows in a range at most, and never under 4096 ranges.
    ranges = max(4096, total // 1_000_000)
    part = F.pmod(place, F.lit(ranges))
    counts = rows.groupBy(part.alias("_range")).agg(F.count("*").alias("n"))
    offsets = saved(
        counts.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_offset"))
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy("_place", *by))
    numbered = (
        rows.withColumns({"_place": place, "_range": part})
        .withColumn("_row", within)
        .join(F.broadcast(offsets), "_range")
        .withColumn("_row", F.col("_row") + F.col("_offset") - 1)
        .drop("_range", "_place", "_offset")
    )
    return numbered, total


def assign_shards(rows: DataFrame, by: list[str], shards: int, seed: int = 29) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``; shard sizes differ by one row at most.

    ``by`` names the columns that identify a row.  Rows that agree on all of
    them are interchangeable and get different slots.  Nulls sort first.
    Existing columns named shard or slot are replaced.  An empty table
    stays empty.
    """
    numbered, total = number_rows(rows.drop("shard", "slot"), by)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permute(batch.to_numpy(), total, seed))

    return (
        numbered.withColumn("_row", place("_row"))
        .withColumns({"shard": (F.col("_row") % shards).cast("int"), "slot": F.floor(F.col("_row") / shards)})
        .drop("_row")
    )
