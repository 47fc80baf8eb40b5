"""When planned trips will really end, judged by how past trips kept their plans."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.timeparts import elapsed_seconds

#: Trips are compared with others whose planned duration falls into the same span of this many seconds.
DURATION_STEP = 1800


def trip_end_forecast(
    landed_pings: DataFrame, clean_trips: DataFrame, as_of: datetime, quiet_secs: int = 7200, least_trips: int = 30
) -> DataFrame:
    """A predicted end for every plan that starts at or after ``as_of``.

    ``landed_pings`` are the clean pings that had landed by then.  Trips that have
    been silent for ``quiet_secs`` count as ended.  The forecast is the planned end
    plus the median delay of trips of like planned duration, or of all where fewer
    than ``least_trips`` are alike.  Without a planned end it is the start plus the
    median time that past trips took, and without any past trips the plan itself.
    """
    step = F.floor(elapsed_seconds(F.col("planned_start"), F.col("planned_end")) / DURATION_STEP)
    plan = ["trip_id", "vehicle_id", "planned_start", "planned_end"]
    plans = clean_trips.where(F.col("planned_start").isNotNull()).select(plan).distinct().withColumn("step", step)

    ends = landed_pings.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.max("event_timestamp").alias("actual_end"))
    ended = ends.where(F.col("actual_end") < F.lit(as_of - timedelta(seconds=quiet_secs)))
    past = plans.join(ended, "trip_id").select(
        "step",
        elapsed_seconds(F.col("planned_end"), F.col("actual_end")).alias("delay"),
        elapsed_seconds(F.col("planned_start"), F.col("actual_end")).alias("taken"),
    )
    median = F.percentile_approx("delay", 0.5, 1000)
    overall = past.agg(median.alias("delay"), F.percentile_approx("taken", 0.5, 1000).alias("taken")).first()
    alike = past.groupBy(F.col("step").alias("s")).agg(median.alias("own"), F.count("delay").alias("n")).where(F.col("n") >= least_trips)

    coming = plans.where(F.col("planned_start") >= F.lit(as_of)).join(alike, F.col("step") == F.col("s"), "left")
    late = F.coalesce("own", F.lit(overall.delay), F.lit(0))
    end = F.timestamp_add("SECOND", late, F.col("planned_end"))
    without_end = F.timestamp_add("SECOND", F.lit(max(overall.taken or 0, 0)), F.col("planned_start"))
    return coming.select(*plan, F.greatest(F.coalesce(end, without_end), "planned_start").alias("predicted_end"))
