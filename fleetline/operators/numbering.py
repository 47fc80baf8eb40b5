"""Gap-free global numbering 1..N in a given order, without one big task.

An unpartitioned ``row_number()`` window moves every row into one partition.
Instead the rows are range-partitioned on the sort key into ordered slices and
sorted inside each slice; the position inside a slice is taken from
``monotonically_increasing_id`` (whose upper bits are the partition index and
lower bits the row's position in that partition).  A per-slice count, whose
size is the number of slices rather than the number of rows, gives each slice
its starting offset.  The numbers equal a global ``row_number`` over the same
order: ties on the whole sort key may take their numbers in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order: list[Column],
    out_col: str,
    slices: int,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out_col`` (long) numbering the rows 1..N by ``order``.

    The sliced, position-tagged rows are materialised once (by
    ``materialize``, else persisted) before the per-slice counts are taken,
    so the counts and the numbered rows come from the same range
    partitioning: range bounds are sampled, and two separate evaluations of
    a shuffled input could otherwise cut different slices.
    """
    ranged = df.repartitionByRange(max(int(slices), 1), *order).sortWithinPartitions(
        *order
    )
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn(
        "_part", F.shiftright(F.col("_mid"), _POSITION_BITS)
    ).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    tagged = materialize(tagged) if materialize else tagged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per slice: a few hundred rows at most, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def slices_for(spark, configured: int) -> int:
    """Slice count: the configured value, else the session's shuffle partitions."""
    if configured and configured > 0:
        return configured
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
