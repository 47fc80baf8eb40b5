"""Keeping the clean pings and the facts current batch by batch.

Raw pings arrive in batches (contiguous ranges of ``ingested_at``).  Each
batch is merged into the stored clean pings, and only the results it can
change are recomputed:

* motion is measured anew on the vehicle-days the batch changed and the next day of
  the same vehicle, whose first gap changes too.  Totals per vehicle, day and trip are
  stored, from which trips that span other days are put together; idle runs likewise
  give the episodes of the whole vehicle;
* all tables of a batch go into one new folder, and a record in the commit log
  names that folder once it is complete.  Readers use the newest one.  A batch
  stopped halfway has changed nothing and can be run again.

Batches are numbered by their source, such as one stream's checkpoint, and a
committed batch is skipped.  Earlier folders stay until someone removes them, so
running readers keep working.  Where the cluster has a table format with
``MERGE INTO``, merge the clean pings and facts there instead, which avoids
copying the rows that a batch leaves alone.

The results after each batch equal the batch queries over all rows that
have arrived so far.
"""

from __future__ import annotations

import uuid
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.timeparts import date_key
from fleetline.operators import cleaning
from fleetline.operators.anomalies import episodes_of_runs, fact_anomaly_events, idle_runs
from fleetline.operators.facts import (
    FACT_INPUTS,
    daily_stats_of_totals,
    day_trip_totals,
    fact_daily_vehicle_summary,
    trip_stats_of_totals,
)
from fleetline.operators.joins import bounded_broadcast
from fleetline.operators.motion import written_metrics
from fleetline.operators.sequence import add_time_slice
from fleetline.plans.model import FleetModel
from fleetline.plans.publish import default_output_root
from fleetline.schemas import (
    ANOMALY_COLUMNS,
    CLEAN_COLUMNS,
    DAILY_FACT_COLUMNS,
    TELEMETRY_SCHEMA,
    TRIP_FACT_COLUMNS,
)
from fleetline.sources.tables import FleetSources

COMMIT_SCHEMA = "number long, source string, batch_id long, cut_to timestamp_ntz, folder string, tables array<string>"

#: Source of the batches that ``IncrementalFleet.run`` cuts itself.
RANGES = "arrival ranges"

DAY = ["vehicle_id", "date_id"]

#: Columns of the stored tables.
TABLES = {
    "clean": TELEMETRY_SCHEMA,
    "daily": (
        "date_id int, vehicle_id string, total_distance_km double, running_hours double, idle_hours double,"
        " avg_speed double, max_speed double, trip_count long, anomaly_count long"
    ),
    "anomalies": (
        "event_id string, vehicle_id string, driver_id string, trip_id string, anomaly_type string, severity string,"
        " start_time timestamp_ntz, end_time timestamp_ntz, duration_secs long, lat double, long double"
    ),
    "trips": (
        "trip_id string, vehicle_id string, driver_id string, origin_city string, destination_city string,"
        " status string, planned_start timestamp_ntz, planned_end timestamp_ntz, actual_start timestamp_ntz,"
        " actual_end timestamp_ntz, actual_distance_km double, avg_speed double, max_speed double,"
        " idle_time_mins double, stoppage_count long"
    ),
    "idle_runs": (
        "vehicle_id string, start_time timestamp_ntz, end_time timestamp_ntz, idle_pings long, first_ping struct<"
        "event_timestamp: timestamp_ntz, event_id: string, driver_id: string, trip_id: string, latitude: double, longitude: double>"
    ),
    "day_trips": (
        "vehicle_id string, date_id int, trip_id string, first_ping struct<event_timestamp: timestamp_ntz,"
        " event_id: string, vehicle_id: string, driver_id: string>, last_time timestamp_ntz, distance_km double,"
        " running_secs long, idle_secs long, speed_sum double, max_speed double, stops long, pings long"
    ),
}


class IncrementalFleet:
    """Stored clean pings, daily fact, trip fact and anomaly records under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        vehicles: DataFrame,
        drivers: DataFrame,
        customers: DataFrame,
        trips: DataFrame,
        cfg: FleetConfig = DEFAULT_CONFIG,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.masters = (vehicles, drivers, customers, trips)
        self.cfg = cfg

    # -- commits ------------------------------------------------------------
    def committed(self) -> DataFrame:
        """The commit log: one row per applied batch."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _last_commit(self, source: str | None = None):
        """The newest commit, of one source if given; None before the first."""
        log = self.committed()
        return (log.where(F.col("source") == source) if source else log).orderBy(F.desc("number")).first()

    def _commit(self, source: str, batch_id: int, cut_to, folder: str, tables: list[str]) -> None:
        """Put ``folder`` in force; one file, so it is there in full or not at all."""
        last = self._last_commit()
        row = (last.number + 1 if last else 0, source, batch_id, cut_to, folder, tables)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _read(self, name: str) -> DataFrame:
        """A table in force; empty before it is first written."""
        last, schema = self._last_commit(), TABLES[name]
        if not last or name not in last.tables:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{last.folder}/{name}")

    # -- current tables -----------------------------------------------------
    def clean(self) -> DataFrame:
        return self._read("clean")

    def daily(self) -> DataFrame:
        return self._read("daily")

    def trip_fact(self) -> DataFrame:
        return self._read("trips")

    def anomaly_records(self) -> DataFrame:
        return self._read("anomalies")

    def fact_anomaly_events(self) -> DataFrame:
        """The anomaly fact in force: stored records, idle ids and anomaly ids assigned now."""
        return number_stored_anomalies(self.spark, self.anomaly_records(), self.cfg)

    # -- one batch ----------------------------------------------------------
    def merge_clean(self, raw_batch: DataFrame, folder: str) -> None:
        """Write the clean pings with the batch merged in, and what that can change.

        Only events that come more than once are compared; all other rows are
        copied as they are, without a shuffle.  Events are matched by a hash, so that
        ids are not shuffled; a chance match merely sends more rows to the comparison.
        ``touched`` gets the vehicle, day and trip of the batch's rows and of the
        stored rows they may replace.
        """
        code = F.xxhash64("event_id")
        new = cleaning.valid_pings(raw_batch, self.masters[0], self.cfg).select(CLEAN_COLUMNS)
        new = self._written(new, f"{folder}/new").withColumn("_code", code)
        current = self.clean().withColumn("_code", code)
        in_both = current.select("_code").join(new.select("_code"), "_code", "left_semi")
        in_batch = new.groupBy("_code").count().where("count > 1").select("_code")
        repeated = self._written(in_both.union(in_batch).distinct(), f"{folder}/repeated")
        repeated = bounded_broadcast(repeated, self.cfg.broadcast_row_limit)
        replaced = self._written(current.join(repeated, "_code", "left_semi").select(CLEAN_COLUMNS), f"{folder}/replaced")
        again = new.join(repeated, "_code", "left_semi").select(CLEAN_COLUMNS)
        best = cleaning.keep_earliest_per_event(replaced.unionByName(again))
        alone = current.unionByName(new).join(repeated, "_code", "left_anti")
        alone.select(CLEAN_COLUMNS).unionByName(best).write.parquet(f"{folder}/clean")
        _days_and_trips(new.select(CLEAN_COLUMNS).unionByName(replaced)).write.parquet(f"{folder}/touched")

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _model_for(self, clean: DataFrame) -> FleetModel:
        v, d, c, t = self.masters
        raw = self.spark.createDataFrame([], TELEMETRY_SCHEMA)
        return FleetModel(self.spark, FleetSources(raw, v, d, c, t), self.cfg, clean=clean)

    def _due(self, clean: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """What the batch can change: vehicles, trips and vehicle-days; then these with the days just before them.

        All of it is told from the stored totals and from what the batch touched.  The
        last table says of each day whether it is ``due``; of a day that is not, when
        its last ping was sent.
        """
        stored, last = self._read("day_trips"), self._last_commit()
        everything = _days_and_trips(clean)
        touched = self.spark.read.schema(everything.schema).parquet(f"{folder}/touched")
        if last and not set(TABLES) <= set(last.tables):
            # After batches that left out a table every vehicle is due.
            touched = self._written(touched.unionByName(everything), f"{folder}/all_touched")
        in_order = Window.partitionBy("vehicle_id").orderBy("date_id")
        days = (
            stored.select(*DAY, "last_time", F.lit(False).alias("changed"))
            .unionByName(touched.select(*DAY, F.lit(None).alias("last_time"), F.lit(True).alias("changed")))
            .groupBy(*DAY)
            .agg(F.max("changed").alias("changed"), F.max("last_time").alias("last_time"))
            .withColumn("due", F.col("changed") | F.lag("changed", 1, False).over(in_order))
            .withColumn("before_due", ~F.col("due") & F.lead("due", 1, False).over(in_order))
        )
        due = self._written(days.where("due or before_due").drop("changed"), f"{folder}/due_days")
        days = due.where("due").select(*DAY)
        trips = stored.join(days, DAY, "left_semi").select("trip_id").unionByName(touched.select("trip_id"))
        trips = self._written(trips.where(F.col("trip_id").isNotNull()).distinct(), f"{folder}/due_trips")
        parts = touched.select("vehicle_id").distinct(), trips, days, due.select(*DAY, "due", "last_time")
        return tuple(bounded_broadcast(part, self.cfg.broadcast_row_limit) for part in parts)

    def upsert_facts(self, folder: str) -> None:
        """Recompute the daily fact, anomaly records and trip fact the batch can change."""
        clean = self.spark.read.schema(TABLES["clean"]).parquet(f"{folder}/clean")
        vehicles, trips, days, read_days = self._due(clean, folder)
        # The first ping of a due day is measured from the last one of the day before.
        pings = (
            clean.withColumn("date_id", date_key("event_timestamp"))
            .join(read_days, DAY)
            .where(F.col("due") | (F.col("event_timestamp") == F.col("last_time")))
            .select(*CLEAN_COLUMNS, "due")
        )
        m = self._model_for(pings)
        m.metrics_sliced = written_metrics(pings, [*FACT_INPUTS, "due"], m.stager.stage, self.cfg).where("due").drop("due")

        # Slices that end with the day, so that a due day's runs replace its stored ones.
        by_slice = add_time_slice(m.metrics_sliced, "event_timestamp", gcd(self.cfg.sequence_bucket_secs, 86400))
        runs = self._read("idle_runs").withColumn("date_id", date_key("start_time")).join(days, DAY, "left_anti")
        runs = runs.drop("date_id").unionByName(idle_runs(by_slice, self.cfg))
        runs = self._written(runs, f"{folder}/idle_runs")
        m.idle_detail = m.stager.stage(
            episodes_of_runs(runs.join(vehicles, "vehicle_id", "left_semi"), self.cfg), "idle_episodes"
        )

        stored, idling = self.anomaly_records(), F.col("anomaly_type") == "EXCESSIVE_IDLING"
        of_pings = stored.where(~idling).withColumn("date_id", date_key("start_time")).join(days, DAY, "left_anti")
        kept = stored.where(idling).join(vehicles, "vehicle_id", "left_anti").unionByName(of_pings.drop("date_id"))
        anomalies = kept.select(ANOMALY_COLUMNS).unionByName(_unnumbered_records(m).select(ANOMALY_COLUMNS))
        anomalies = self._written(anomalies, f"{folder}/anomalies")

        totals = self._read("day_trips").join(days, DAY, "left_anti").unionByName(day_trip_totals(m.metrics_sliced))
        totals = self._written(totals, f"{folder}/day_trips")
        m.daily_stats = daily_stats_of_totals(totals.join(days, DAY, "left_semi"))
        m.trip_stats = trip_stats_of_totals(totals.join(trips, "trip_id", "left_semi"))

        # An idle episode counts on the day it began, which may be none of the due days.
        motion = [c for c in DAILY_FACT_COLUMNS if c != "anomaly_count"]
        stats = self.daily().join(days, DAY, "left_anti").select(motion).unionByName(m.daily_stats.select(motion))
        fact_daily_vehicle_summary(stats, anomalies).write.parquet(f"{folder}/daily")

        summary = m.fact_trip_summary.join(trips, "trip_id", "left_semi").select(TRIP_FACT_COLUMNS)
        others = self.trip_fact().join(trips, "trip_id", "left_anti").select(TRIP_FACT_COLUMNS)
        others.unionByName(summary).write.parquet(f"{folder}/trips")
        m.release()

    def apply_batch(self, batch_id: int, raw_batch: DataFrame, cut_to=None, facts: bool = True, source: str = RANGES) -> None:
        """Merge one batch of ``source`` and update the facts; one that is already committed is skipped."""
        last = self._last_commit(source)
        if last and batch_id <= last.batch_id:
            return
        folder = f"{self.root}/state-{uuid.uuid4().hex}"
        self.merge_clean(raw_batch, folder)
        if facts:
            self.upsert_facts(folder)
        self._commit(source, batch_id, cut_to, folder, list(TABLES) if facts else ["clean"])

    def run(self, raw: DataFrame, cuts: list, facts: bool = True) -> None:
        """Apply the pings that arrived since the last run, one batch up to each cut.

        The first batch takes everything up to its cut; pass the maximum
        ``ingested_at`` as the last cut to cover the whole table.  Cuts at or
        before the last committed one are passed over, so the cuts of a later
        run need not repeat those of an earlier one.
        """
        last = self._last_commit(RANGES)
        batch_id, low = (last.batch_id + 1, last.cut_to) if last else (0, None)
        for high in sorted(cuts):
            if low is not None and high <= low:
                continue
            arrived = F.col("ingested_at") <= F.lit(high)
            if low is not None:
                arrived &= F.col("ingested_at") > F.lit(low)
            self.apply_batch(batch_id, raw.where(arrived), high, facts)
            batch_id, low = batch_id + 1, high


def _days_and_trips(pings: DataFrame) -> DataFrame:
    """The distinct vehicle, day and trip of the pings, with the time of the last ping of each."""
    per_trip = pings.groupBy("vehicle_id", date_key("event_timestamp").alias("date_id"), "trip_id")
    return per_trip.agg(F.max("event_timestamp").alias("last_time"))


def _unnumbered_records(m: FleetModel) -> DataFrame:
    """Anomaly records of a model with idle records left unnumbered (event_id null)."""
    idling = (
        m.idle_detail.where(F.col("duration_secs") > m.cfg.excessive_idle_secs)
        .withColumn("_n", F.lit(None).cast("long"))
    )
    from fleetline.operators.anomalies import _record, idle_severity

    idle_records = _record(
        idling,
        "EXCESSIVE_IDLING",
        idle_severity(F.col("duration_secs"), m.cfg),
        F.col("start_time"),
        F.col("end_time"),
        F.col("duration_secs"),
        event_id=F.lit(None).cast("string"),
    )
    return reduce(
        lambda a, b: a.unionByName(b),
        [m.overspeeding_events.select(ANOMALY_COLUMNS), m.gps_jump_events.select(ANOMALY_COLUMNS),
         idle_records.select(ANOMALY_COLUMNS)],
    )


def number_stored_anomalies(spark: SparkSession, records: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assign IDLE_ ids (by vehicle, start) and anomaly ids to stored records."""
    from fleetline.operators.numbering import number_rows, slices_for

    idle = records.where(F.col("anomaly_type") == "EXCESSIVE_IDLING")
    other = records.where(F.col("anomaly_type") != "EXCESSIVE_IDLING")
    numbered = number_rows(
        idle, [F.col("vehicle_id").asc(), F.col("start_time").asc()], "_n", slices_for(spark, cfg.numbering_slices)
    ).withColumn("event_id", F.format_string("IDLE_%07d", F.col("_n")))
    # The stacked records are numbered again by start time; each numbering
    # materialises its own tagged input, so the shuffled union is safe.
    stacked = other.select(ANOMALY_COLUMNS).unionByName(numbered.select(ANOMALY_COLUMNS))
    return fact_anomaly_events(spark, stacked, cfg)


def arrival_cuts(raw: DataFrame, batches: int) -> list:
    """Cut points splitting ``ingested_at`` into about ``batches`` contiguous ranges.

    Taken from an approximate quantile sketch (one small aggregate); the
    last cut is the exact maximum so the whole table is covered.
    """
    import datetime as dt

    from fleetline.functions.timeparts import epoch_micros

    qs = [i / batches for i in range(1, batches)]
    row = raw.agg(
        F.percentile_approx(epoch_micros("ingested_at"), qs, 1000).alias("q")
        if qs
        else F.lit(None).alias("q"),
        F.max("ingested_at").alias("hi"),
    ).collect()[0]
    cuts = []
    if row.q:
        for v in row.q:
            cuts.append(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v)))
    if row.hi is not None:
        cuts.append(row.hi)
    return sorted(set(cuts))


def incremental_root(spark: SparkSession, name: str) -> str:
    """A fresh state folder for one incremental run under the shared output folder."""
    return f"{default_output_root(spark)}/{name}-{uuid.uuid4().hex}"
