"""Per-key ordered sequences that stay exact when one key is very hot.

A plain ``lag`` or running sum over ``Window.partitionBy(key)`` sends a key's
whole history to one task; a vehicle that sends a third of all pings would
then serialise the job.  Here each key's sequence is cut into time slices:
the window runs per (key, slice), and the first row of each slice takes its
carried value from a small per-slice summary (one row per key and slice) that
is itself ordered per key.  The results equal the unsliced window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.timeparts import epoch_seconds, floor_div

SLICE = "_slice"
FIRST_IN_SLICE, LAST_IN_SLICE = "_first_in_slice", "_last_in_slice"


def add_time_slice(df: DataFrame, ts_col: str, width_secs: int) -> DataFrame:
    """Add the ``_slice`` column: whole-second time divided into ``width_secs``."""
    return df.withColumn(SLICE, floor_div(epoch_seconds(ts_col), width_secs))


def _join_on_key_and_slice(
    rows: DataFrame, per_slice: DataFrame, key: str, key_may_be_null: bool
) -> DataFrame:
    """Left join a per-slice table (keyed ``_ck``, ``_cs``) back onto the rows.

    With ``key_may_be_null`` the key comparison is null-safe, so rows with a
    null key keep their carry.  Without it the join keys are exactly the
    window's partitioning columns, and the rows are not shuffled again.
    """
    if key_may_be_null:
        cond = rows[key].eqNullSafe(per_slice["_ck"]) & (rows[SLICE] == per_slice["_cs"])
        return rows.join(per_slice, cond, "left").drop("_ck", "_cs")
    renamed = per_slice.withColumnRenamed("_ck", key).withColumnRenamed("_cs", SLICE)
    return rows.join(renamed, [key, SLICE], "left")


def previous_values(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    prefix: str = "prev_",
    key_may_be_null: bool = True,
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same key.

    Rows are ordered per ``key`` by ``order`` (ascending, nulls first), which
    must be a total order within a key and must start with the column the
    ``_slice`` was derived from.  The first row of a key gets nulls.
    """
    in_slice = Window.partitionBy(key, SLICE).orderBy(*order)
    out = df
    for v in values:
        out = out.withColumn("_lag_" + v, F.lag(v).over(in_slice))
    out = out.withColumn("_first_in_slice", F.row_number().over(in_slice) == 1)

    # The last row of every (key, slice), then for each slice the last row of
    # the key's previous non-empty slice.  One row per key and slice.
    fields = [F.col(c).alias("_o%d" % i) for i, c in enumerate(order)]
    fields += [F.col(v).alias("_v_" + v) for v in values]
    last = df.groupBy(key, SLICE).agg(F.max(F.struct(*fields)).alias("_last"))
    per_key = Window.partitionBy(key).orderBy(SLICE)
    carry = last.select(
        F.col(key).alias("_ck"), F.col(SLICE).alias("_cs"), F.lag("_last").over(per_key).alias("_carry")
    )
    out = _join_on_key_and_slice(out, carry, key, key_may_be_null)
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_first_in_slice"), F.col("_carry._v_" + v)).otherwise(
                F.col("_lag_" + v)
            ),
        )
    return out.drop("_carry", "_first_in_slice", *["_lag_" + v for v in values])


def previous_in_slice(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the row before in the same key and slice, and mark where slices begin and end.

    Once the result is written, :func:`previous_of_first` completes it without
    reading all rows again.
    """
    in_slice = Window.partitionBy(key, SLICE).orderBy(*order)
    return df.withColumns(
        {prefix + v: F.lag(v).over(in_slice) for v in values}
        | {
            FIRST_IN_SLICE: F.row_number().over(in_slice) == 1,
            LAST_IN_SLICE: F.lead(F.lit(True)).over(in_slice).isNull(),
        }
    )


def previous_of_first(marked: DataFrame, key: str, values: list[str], prefix: str) -> DataFrame:
    """The first row of every slice, with ``prefix + v`` taken from the last row of the key's slice before."""
    per_key = Window.partitionBy(key).orderBy(SLICE, F.desc(FIRST_IN_SLICE))
    edges = marked.where(F.col(FIRST_IN_SLICE) | F.col(LAST_IN_SLICE))
    return edges.withColumns({prefix + v: F.lag(v).over(per_key) for v in values}).where(FIRST_IN_SLICE)


def running_sum(
    df: DataFrame,
    key: str,
    order: list[str],
    value: Column,
    out_col: str,
    key_may_be_null: bool = True,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to this one.

    Uses the same slicing as :func:`previous_values`: a running sum inside
    each (key, slice), plus the total of the key's earlier slices.
    """
    tmp = df.withColumn("_v", value.cast("long"))
    in_slice = (
        Window.partitionBy(key, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tmp = tmp.withColumn("_within", F.sum("_v").over(in_slice))
    totals = tmp.groupBy(key, SLICE).agg(F.sum("_v").alias("_slice_total"))
    before = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        F.col(key).alias("_ck"),
        F.col(SLICE).alias("_cs"),
        F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        _join_on_key_and_slice(tmp, offsets, key, key_may_be_null)
        .withColumn(out_col, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_v", "_within", "_offset")
    )
