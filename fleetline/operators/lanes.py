"""Performance of lanes: pairs of origin and destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.functions.measures import zero_if_null
from fleetline.functions.timeparts import elapsed_seconds

LANE = ["origin", "destination"]


def _place(city: str) -> Column:
    return F.lower(F.trim(city))


def exact_medians(rows: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """The exact median of a whole-number column per group; for an even count the mean of the middle two.

    Equal values are counted first, so a busy group is ordered by its distinct
    values and not by its rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("n"))
    within = Window.partitionBy(*group)
    up_to = F.sum("n").over(within.orderBy(value))
    placed = counts.withColumns({"up_to": up_to, "total": F.sum("n").over(within)})
    middle = [F.min(F.when(2 * F.col("up_to") >= F.col("total") + extra, F.col(value))) for extra in (0, 1)]
    low, high = (m.cast("double") for m in middle)
    return placed.groupBy(*group).agg(((low + high) / 2).alias(out))


def lane_performance(metrics: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Per lane: trips, median duration, mean distance and share of trips that ended on time.

    City names are compared without case and surrounding spaces.  A trip counts
    once in each lane that its plans name; its latest planned end there decides.
    """
    driven = (
        metrics.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min("event_timestamp").alias("actual_start"),
            F.max("event_timestamp").alias("actual_end"),
            F.sum(zero_if_null("dist_to_prev_km")).alias("driven_km"),
        )
    )
    plans = clean_trips.groupBy("trip_id", _place("origin_city").alias("origin"), _place("destination_city").alias("destination")).agg(
        F.max("planned_end").alias("planned_end")
    )
    trips = plans.join(driven, "trip_id").withColumn("duration", elapsed_seconds(F.col("actual_start"), F.col("actual_end")))
    on_time = F.avg((F.col("actual_end") <= F.col("planned_end")).cast("double"))
    totals = trips.groupBy(*LANE).agg(
        F.count("*").alias("trips"), F.avg("driven_km").alias("avg_distance_km"), on_time.alias("on_time_share")
    )
    medians = exact_medians(trips, LANE, "duration", "median_duration_secs").withColumnsRenamed({"origin": "o", "destination": "d"})
    same = F.col("origin").eqNullSafe(F.col("o")) & F.col("destination").eqNullSafe(F.col("d"))
    return totals.join(medians, same).select(*LANE, "trips", "median_duration_secs", "avg_distance_km", "on_time_share")
