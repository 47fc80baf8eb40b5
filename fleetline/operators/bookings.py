"""Trip plans that need one vehicle at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.functions.timeparts import elapsed_seconds, epoch_seconds, floor_div


def is_live() -> Column:
    """The plan is not cancelled; case and surrounding spaces do not matter, no status counts as live."""
    return F.coalesce(F.upper(F.trim("status")) != "CANCELLED", F.lit(True))


def vehicle_double_bookings(clean_trips: DataFrame) -> DataFrame:
    """One row per pair of live plans of a vehicle, of different trips, whose times overlap.

    Of two plans that overlap, one starts while the other runs.  A plan is looked
    up in time bins of about its own length, of which it touches two or three, and
    the other one by the bin in which it starts.  So plans meet only if they are
    close in time, and a vehicle with very many plans is spread over its bins.
    """
    plan = ["trip_id", "vehicle_id", "planned_start", "planned_end"]
    plans = clean_trips.where(is_live() & (F.col("planned_start") < F.col("planned_end"))).select(plan).distinct()
    # Bins of 2 ** level seconds.
    secs = F.greatest(elapsed_seconds(F.col("planned_start"), F.col("planned_end")), F.lit(1))
    levelled = plans.withColumn("level", F.ceil(F.log2(secs)).cast("int"))

    def bin_of(time: str, level: Column) -> Column:
        return F.floor(epoch_seconds(time) / F.pow(F.lit(2.0), level)).cast("long")

    running = levelled.withColumn(
        "bin", F.explode(F.sequence(bin_of("planned_start", F.col("level")), bin_of("planned_end", F.col("level"))))
    ).select("level", "bin", F.col("vehicle_id").alias("v"), F.struct(plan).alias("p"))
    # A level stands for a power of two, so there are at most 64.
    levels = [row.level for row in levelled.select("level").distinct().collect()]
    each = F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("l")
    starting = plans.select("*", each).select(
        "l", bin_of("planned_start", F.col("l")).alias("b"), "vehicle_id", F.struct(plan).alias("q")
    )
    begin_p, begin_q = (F.struct(f"{s}.planned_start", f"{s}.planned_end", f"{s}.trip_id") for s in "pq")
    meets = (
        (F.col("v") == F.col("vehicle_id"))
        & (F.col("level") == F.col("l"))
        & (F.col("bin") == F.col("b"))
        & (F.col("q.planned_start") < F.col("p.planned_end"))
        & (begin_p < begin_q)
        & (F.col("p.trip_id") != F.col("q.trip_id"))
    )
    in_order = F.col("p.trip_id") < F.col("q.trip_id")
    pairs = running.join(starting, meets).select(
        "vehicle_id", F.when(in_order, F.col("p")).otherwise(F.col("q")).alias("a"), F.when(in_order, F.col("q")).otherwise(F.col("p")).alias("b")
    )
    return pairs.select(
        "vehicle_id",
        *(F.col(f"{s}.{c}").alias(f"{name}_{s}") for s in "ab" for c, name in (("trip_id", "trip"), ("planned_start", "start"), ("planned_end", "end"))),
        elapsed_seconds(F.greatest("a.planned_start", "b.planned_start"), F.least("a.planned_end", "b.planned_end")).alias("overlap_secs"),
    )
