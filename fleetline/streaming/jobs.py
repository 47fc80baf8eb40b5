"""Live fleet tables from a stream of landed raw-ping files.

Raw telemetry files landing in a folder are read with Structured Streaming
in arrival order (``maxFilesPerTrigger`` files per micro-batch).  Each
micro-batch is applied with ``foreachBatch`` through the incremental upkeep
of :mod:`fleetline.plans.incremental`: the clean table, the daily and trip
facts and the anomaly records of the vehicles it touches are recomputed and
upserted.  Progress is kept in the stream's checkpoint, and applying a batch
is idempotent, so a stop and restart (which may replay the last batch) gives
the same tables as an uninterrupted run.

Late pings need no watermark: a late ping simply changes the vehicles and
trips it touches when it lands, and the affected rows are rewritten.  The
tables in force after the last file equal the batch queries over the whole
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.plans.incremental import IncrementalFleet
from fleetline.schemas import ANOMALY_COLUMNS, RAW_TELEMETRY_SCHEMA


def start_fleet_stream(
    spark: SparkSession,
    landing_dir: str,
    fleet: IncrementalFleet,
    checkpoint_location: str,
    max_files_per_trigger: int | None = 1,
    facts: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the tables of ``fleet``.

    Without ``max_files_per_trigger`` a micro-batch takes every file that has
    landed.  With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the folder for new files.
    """
    files = spark.readStream.schema(RAW_TELEMETRY_SCHEMA)
    if max_files_per_trigger is not None:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    pings = files.parquet(landing_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start anew with every checkpoint, whose query id tells them apart.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        fleet.apply_batch(int(batch_id), batch, facts=facts, source=f"stream {query_id}")

    writer = pings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class FleetStream:
    """The live tables kept by a fleet stream, as they are in force now."""

    def __init__(self, fleet: IncrementalFleet, cfg: FleetConfig = DEFAULT_CONFIG):
        self.fleet = fleet
        self.cfg = cfg

    def clean_telemetry(self) -> DataFrame:
        return self.fleet.clean()

    def daily_vehicle_summary(self) -> DataFrame:
        return self.fleet.daily()

    def trip_summary(self) -> DataFrame:
        return self.fleet.trip_fact()

    def fact_anomaly_events(self) -> DataFrame:
        return self.fleet.fact_anomaly_events()

    def _alerts(self, anomaly_type: str) -> DataFrame:
        return (
            self.fleet.anomaly_records()
            .where(F.col("anomaly_type") == anomaly_type)
            .select(ANOMALY_COLUMNS)
        )

    def overspeed_alerts(self) -> DataFrame:
        return self._alerts("OVERSPEEDING")

    def gps_jump_alerts(self) -> DataFrame:
        return self._alerts("GPS_JUMP")

    def idle_episodes(self) -> DataFrame:
        """Excessive-idling sessions in force, with their IDLE_ numbers assigned now."""
        return self.fleet.fact_anomaly_events().where(
            F.col("anomaly_type") == "EXCESSIVE_IDLING"
        ).select(ANOMALY_COLUMNS)
