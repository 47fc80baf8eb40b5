"""The three anomaly detectors and the numbered anomaly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.states import is_idle
from fleetline.functions.timeparts import date_key, day_of_week_monday0, elapsed_seconds
from fleetline.operators.joins import bounded_broadcast
from fleetline.operators.numbering import number_rows, slices_for
from fleetline.operators.sequence import SLICE, add_time_slice
from fleetline.schemas import ANOMALY_COLUMNS, FACT_ANOMALY_COLUMNS

SPEED_LIMIT_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("threshold", T.IntegerType()),
    ]
)


def speed_limits(spark: SparkSession, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rule table: one row per limited vehicle type with its limit in km/h."""
    return spark.createDataFrame(list(cfg.speed_limits), SPEED_LIMIT_SCHEMA)


def vehicle_speed_limits(
    dim_vehicle: DataFrame, limits: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each dimension row whose type has a limit, with the limit and HIGH cut-off.

    Registry repeats give repeated rows and an id listed with two limited
    types gets both, exactly as an inner join would.
    """
    return dim_vehicle.join(F.broadcast(limits), "vehicle_type", "inner").select(
        "vehicle_id",
        "vehicle_type",
        F.col("threshold").cast("int").alias("threshold"),
        (F.col("threshold").cast("double") * F.lit(cfg.high_severity_factor)).alias(
            "high_threshold_kmph"
        ),
    )


def _record(df: DataFrame, anomaly_type: str, severity, start, end, duration, event_id=None):
    return df.select(
        (event_id if event_id is not None else F.col("event_id")).alias("event_id"),
        "vehicle_id",
        "driver_id",
        "trip_id",
        F.lit(anomaly_type).alias("anomaly_type"),
        severity.alias("severity"),
        start.alias("start_time"),
        end.alias("end_time"),
        duration.cast("long").alias("duration_secs"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("long"),
    )


def overspeeding_events(
    metrics: DataFrame,
    limits_per_vehicle: DataFrame,
    cfg: FleetConfig = DEFAULT_CONFIG,
    checked: bool = False,
) -> DataFrame:
    """One record per ping and limit row of its vehicle with speed above the limit.

    Exactly at the limit is legal; above ``high_threshold_kmph`` is HIGH.
    The per-vehicle limit table is master-sized and broadcast after a size
    check, so pings are never shuffled for this join; ``checked`` says the
    caller has already made that check.
    """
    limits = (
        limits_per_vehicle if checked else bounded_broadcast(limits_per_vehicle, cfg.broadcast_row_limit)
    )
    hits = metrics.join(limits, "vehicle_id", "inner").where(
        F.col("speed_kmph") > F.col("threshold")
    )
    severity = F.when(
        F.col("speed_kmph") > F.col("high_threshold_kmph"), F.lit("HIGH")
    ).otherwise(F.lit("MEDIUM"))
    ts = F.col("event_timestamp")
    return _record(hits, "OVERSPEEDING", severity, ts, ts, F.lit(0))


def gps_jump_events(metrics: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One HIGH record per ping whose implied speed exceeds the jump threshold."""
    jumps = metrics.where(F.col("calc_speed_kmph") > cfg.jump_speed_kmph)
    ts = F.col("event_timestamp")
    return _record(jumps, "GPS_JUMP", F.lit("HIGH"), ts, ts, F.col("time_to_prev_secs"))


def idle_episodes_detail(
    metrics_sliced: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Idle episodes per vehicle with the attributes of their first idle ping.

    Idle pings (ignition exactly 'ON', speed 0) are taken alone, in
    (event_timestamp, event_id) order per vehicle.  A ping starts a new
    episode when it is the vehicle's first idle ping or more than
    ``idle_gap_secs`` whole seconds after the previous idle ping; moving or
    parked pings in between do not end an episode.

    Runs are formed inside each time slice first, with one shuffle of the idle
    pings, and come out as one row each.  Runs that continue across a slice
    boundary are then merged per vehicle.  Time alone bounds their number: runs
    of one slice lie at least the gap apart, however many pings they hold.
    """
    return episodes_of_runs(idle_runs(metrics_sliced, cfg), cfg)


def _opens(previous: str, current: str, cfg: FleetConfig):
    gap = elapsed_seconds(F.col(previous), F.col(current))
    return (F.col(previous).isNull() | (gap > cfg.idle_gap_secs)).cast("long")


def idle_runs(metrics_sliced: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The parts of idle episodes that lie in one time slice each; they depend on the pings of that slice only."""
    if SLICE not in metrics_sliced.columns:
        metrics_sliced = add_time_slice(
            metrics_sliced, "event_timestamp", cfg.sequence_bucket_secs
        )
    first_ping = ["event_timestamp", "event_id", "driver_id", "trip_id", "latitude", "longitude"]
    in_slice = Window.partitionBy("vehicle_id", SLICE).orderBy("event_timestamp", "event_id")
    return (
        metrics_sliced.where(is_idle())
        .select("vehicle_id", SLICE, *first_ping)
        .withColumn("_previous", F.lag("event_timestamp").over(in_slice))
        .withColumn("_run", F.sum(_opens("_previous", "event_timestamp", cfg)).over(in_slice))
        .groupBy("vehicle_id", SLICE, "_run")
        .agg(
            F.min("event_timestamp").alias("start_time"),
            F.max("event_timestamp").alias("end_time"),
            F.count(F.lit(1)).alias("idle_pings"),
            F.min(F.struct(*first_ping)).alias("first_ping"),
        )
        .drop(SLICE, "_run")
    )


def episodes_of_runs(runs: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Idle episodes from all :func:`idle_runs` of their vehicles."""
    per_vehicle = Window.partitionBy("vehicle_id").orderBy("start_time")
    episodes = (
        runs.withColumn("_previous", F.lag("end_time").over(per_vehicle))
        .withColumn("episode_num", F.sum(_opens("_previous", "start_time", cfg)).over(per_vehicle))
        .groupBy("vehicle_id", "episode_num")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("idle_pings").alias("idle_pings"),
            F.min("first_ping").alias("_first"),
        )
    )
    return episodes.select(
        "vehicle_id",
        F.col("episode_num").cast("long").alias("episode_num"),
        "start_time",
        "end_time",
        elapsed_seconds(F.col("start_time"), F.col("end_time")).alias("duration_secs"),
        "idle_pings",
        F.col("_first.driver_id").alias("driver_id"),
        F.col("_first.trip_id").alias("trip_id"),
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
    )


def idle_episodes(metrics_sliced: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """All idle episodes before the duration filter, flagged when excessive."""
    return idle_episodes_from_detail(idle_episodes_detail(metrics_sliced, cfg), cfg)


def idle_episodes_from_detail(ep: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The public idle-episode columns of :func:`idle_episodes_detail` output."""
    return ep.select(
        "vehicle_id",
        "episode_num",
        "start_time",
        "end_time",
        "duration_secs",
        "idle_pings",
        (F.col("duration_secs") > cfg.excessive_idle_secs).alias("excessive"),
    )


def excessive_idling_events(
    spark: SparkSession, metrics_sliced: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, materialize=None
) -> DataFrame:
    """One record per idle episode longer than ``excessive_idle_secs``.

    Records are numbered 1..N by vehicle_id (byte order) then start_time; the
    event id is ``IDLE_`` and the number padded to 7 digits, growing beyond.
    """
    return excessive_idling_from_detail(spark, idle_episodes_detail(metrics_sliced, cfg), cfg, materialize)


def excessive_idling_from_detail(
    spark: SparkSession, detail: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, materialize=None
) -> DataFrame:
    """Excessive-idling records from :func:`idle_episodes_detail` output."""
    ep = detail.where(F.col("duration_secs") > cfg.excessive_idle_secs)
    numbered = number_rows(
        ep,
        [F.col("vehicle_id").asc(), F.col("start_time").asc()],
        "_n",
        slices_for(spark, cfg.numbering_slices),
        materialize,
    )
    d = F.col("duration_secs")
    severity = idle_severity(d, cfg)
    return _record(
        numbered,
        "EXCESSIVE_IDLING",
        severity,
        F.col("start_time"),
        F.col("end_time"),
        d,
        event_id=F.format_string("IDLE_%07d", F.col("_n")),
    )


def idle_severity(duration, cfg: FleetConfig = DEFAULT_CONFIG):
    """LOW below ``idle_medium_secs``, MEDIUM below ``idle_high_secs``, else HIGH."""
    return (
        F.when(duration < cfg.idle_medium_secs, F.lit("LOW"))
        .when(duration < cfg.idle_high_secs, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def all_anomalies(overspeeding: DataFrame, jumps: DataFrame, idling: DataFrame) -> DataFrame:
    """The three detectors stacked; a ping may appear under two types."""
    return (
        overspeeding.select(ANOMALY_COLUMNS)
        .unionByName(jumps.select(ANOMALY_COLUMNS))
        .unionByName(idling.select(ANOMALY_COLUMNS))
    )


ANOMALY_ORDER = [
    "start_time",
    "anomaly_type",
    "vehicle_id",
    "event_id",
    "severity",
    "driver_id",
    "trip_id",
    "end_time",
    "duration_secs",
    "lat",
    "long",
]


def fact_anomaly_events(
    spark: SparkSession, anomalies: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, materialize=None
) -> DataFrame:
    """Anomalies numbered 1..N by start time, type, vehicle and event id.

    The remaining columns break any further tie, so only fully identical
    records can swap numbers.
    """
    numbered = number_rows(
        anomalies,
        [F.col(c).asc_nulls_first() for c in ANOMALY_ORDER],
        "anomaly_id",
        slices_for(spark, cfg.numbering_slices),
        materialize,
    )
    st = F.col("start_time")
    return numbered.select(
        "anomaly_id",
        *ANOMALY_COLUMNS[:],
        date_key(st).alias("date_id"),
        F.hour(st).cast("long").alias("hour_of_day"),
        day_of_week_monday0(st).alias("day_of_week"),
    ).select(FACT_ANOMALY_COLUMNS)
