"""Live alerts for planned trips that have sent no ping when they should be under way.

Plans and pings are read as streams and meet in the state of their trip.  A plan
sets a timer for the moment it falls due; time is the latest arrival of any ping.
If no ping of the trip has landed when the timer goes off, an alert is written at
once, and a second record follows with the first ping that lands after all.

State, timers and written alerts advance together in the stream's checkpoint, so
a stop and restart loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetline.functions.timeparts import epoch_micros
from fleetline.operators.bookings import is_live
from fleetline.operators.cleaning import has_required_fields, has_valid_speed, registry_ids

#: Times are microseconds since 1970-01-01.
ALERT_COLUMNS = ("trip_id", "vehicle_id", "planned_start", "due_at", "first_landed_at")
ALERT_SCHEMA = "trip_id string, vehicle_id string, planned_start long, due_at long, first_landed_at long"
#: Per trip its first valid arrival, and of each plan the vehicle, the start and how far it has come.
STATE_SCHEMA = "landed long, vehicles array<string>, starts array<long>, stages array<int>"
WAITING, ALERTED, CLOSED = range(3)


def watch_trip(overdue_micros: int):
    """The state function of one trip, whose plans fall due ``overdue_micros`` after their start."""

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        landed, *lists = state.get if state.exists else (None, [], [], [])
        plans = {(vehicle, start): stage for vehicle, start, stage in zip(*lists, strict=True)}
        for batch in batches:
            arrivals = batch["landed"].dropna()
            if len(arrivals):
                landed = min(int(arrivals.min()), landed if landed is not None else int(arrivals.min()))
            for vehicle, start in batch.loc[batch["planned_start"].notna(), ["vehicle_id", "planned_start"]].drop_duplicates().itertuples(index=False):
                plans.setdefault((vehicle, int(start)), WAITING)
        # The watermark trails the latest arrival by a millisecond.
        now = state.getCurrentWatermarkMs() + 1
        alerts, timers = [], []
        for (vehicle, start), stage in plans.items():
            due = start + overdue_micros
            due_ms = -(-due // 1000)
            if stage == WAITING and landed is not None and landed <= due:
                plans[vehicle, start] = CLOSED
            elif stage == WAITING and landed is None and due_ms > now:
                timers.append(due_ms)
            elif stage == WAITING or stage == ALERTED and landed is not None:
                alerts.append((key[0], vehicle, start, due, landed))
                plans[vehicle, start] = ALERTED if landed is None else CLOSED
        state.update((landed, [v for v, _ in plans], [s for _, s in plans], list(plans.values())))
        if timers:
            state.setTimeoutTimestamp(min(timers) - 2)
        if alerts:
            yield pd.DataFrame(alerts, columns=ALERT_COLUMNS).astype(dict.fromkeys(ALERT_COLUMNS[2:], "Int64"))

    return watch


def start_overdue_alerts(
    pings: DataFrame,
    plans: DataFrame,
    vehicles: DataFrame,
    alerts_dir: str,
    checkpoint_location: str,
    overdue_after_secs: int = 1800,
    available_now: bool = True,
) -> StreamingQuery:
    """Writes alerts for the streamed trip ``plans`` to ``alerts_dir`` as they fall due.

    ``pings`` is a stream of raw telemetry in the order of ``ingested_at``;
    ``vehicles`` is the registry.  Only pings that pass cleaning count as reports,
    but every ping moves time on.  With ``available_now`` the stream ends when
    everything that has landed is read.
    """
    known = registry_ids(vehicles).distinct().withColumn("known", F.lit(True))
    valid = has_required_fields() & has_valid_speed() & F.coalesce("known", F.lit(False)) & F.col("trip_id").isNotNull()
    # The condition reads the arrival time, so Spark cannot drop pings before they have moved the watermark.
    reports = (
        pings.join(known, "vehicle_id", "left")
        .select(F.timestamp_micros(epoch_micros("ingested_at")).alias("arrived"), "trip_id", valid.alias("valid"))
        .withWatermark("arrived", "1 millisecond")
        .where(F.when(F.col("arrived").isNotNull(), F.col("valid")))
    )
    live = plans.where(F.col("trip_id").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("planned_start").isNotNull() & is_live())
    nothing = F.lit(None)
    rows = reports.select(
        "arrived", "trip_id", nothing.cast("string").alias("vehicle_id"), F.unix_micros("arrived").alias("landed"), nothing.cast("long").alias("planned_start")
    ).union(live.select(nothing.cast("timestamp"), "trip_id", "vehicle_id", nothing.cast("long"), epoch_micros("planned_start")))
    alerts = rows.groupBy("trip_id").applyInPandasWithState(
        watch_trip(overdue_after_secs * 1_000_000), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = alerts.writeStream.format("parquet").option("path", alerts_dir).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def overdue_trip_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts in force: one row per overdue plan, with its first arrival once there is one."""
    def time(name: str):
        return F.timestamp_add("MICROSECOND", F.col(name), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(name)

    written = spark.read.schema(ALERT_SCHEMA).parquet(alerts_dir)
    latest = written.groupBy(*ALERT_COLUMNS[:-1]).agg(F.max("first_landed_at").alias("first_landed_at"))
    return latest.select("trip_id", "vehicle_id", *map(time, ALERT_COLUMNS[2:]))
