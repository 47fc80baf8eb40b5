"""Reading the raw fleet sources with declared schemas.

Telemetry is Parquet.  Masters may be Parquet or CSV exports with a header;
either way columns are matched by name against the declared schema, extra
columns are dropped and missing ones read as null.  CSV fields are read as text
and cast by name, so phone numbers such as ``+999123456789`` keep their plus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.schemas import (
    CUSTOMERS_SCHEMA,
    DRIVERS_SCHEMA,
    RAW_TELEMETRY_SCHEMA,
    TRIPS_SCHEMA,
    VEHICLES_SCHEMA,
)

SOURCE_NAMES = ("telemetry_events", "vehicles", "drivers", "customers", "trips")


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of a source inside a folder: ``name.csv`` if only that exists, else ``name.parquet``.

    Looked up through the file system that the path names, so shared stores work
    like local folders.
    """
    context = spark.sparkContext
    found = {}
    for ext in (".parquet", ".csv"):
        path = context._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}{ext}")
        found[ext] = path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)
    return f"{source_dir.rstrip('/')}/{name}{'.csv' if found['.csv'] and not found['.parquet'] else '.parquet'}"


def _read_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.endswith(".csv"):
        # Without a declared schema all fields are text under their header names.
        raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        # An empty field is null, quoted or not.
        return raw.select(
            [
                (F.nullif(F.col(f"`{f.name}`"), F.lit("")) if f.name in raw.columns else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema
            ]
        )
    return spark.read.schema(schema).parquet(path)


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Raw pings with the declared telemetry columns plus ``ingested_at``."""
    return _read_by_name(spark, path, RAW_TELEMETRY_SCHEMA)


def read_master(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A master export read by column name against ``schema``."""
    return _read_by_name(spark, path, schema)


@dataclass(frozen=True)
class FleetSources:
    """The five raw inputs of one run, as lazy DataFrames."""

    telemetry: DataFrame
    vehicles: DataFrame
    drivers: DataFrame
    customers: DataFrame
    trips: DataFrame


def load_sources(spark: SparkSession, source_dir: str) -> FleetSources:
    """Bind the five sources found in ``source_dir``."""
    return FleetSources(
        telemetry=read_telemetry(spark, source_path(spark, source_dir, "telemetry_events")),
        vehicles=read_master(spark, source_path(spark, source_dir, "vehicles"), VEHICLES_SCHEMA),
        drivers=read_master(spark, source_path(spark, source_dir, "drivers"), DRIVERS_SCHEMA),
        customers=read_master(
            spark, source_path(spark, source_dir, "customers"), CUSTOMERS_SCHEMA
        ),
        trips=read_master(spark, source_path(spark, source_dir, "trips"), TRIPS_SCHEMA),
    )


def stacked_masters(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the CSV exports ``vehicles``, ``drivers``, ``customers`` and ``trips`` in ``folder``.

    ``source`` names a row's file; columns that its file does not have are null.
    """
    schemas = {"vehicles": VEHICLES_SCHEMA, "drivers": DRIVERS_SCHEMA, "customers": CUSTOMERS_SCHEMA, "trips": TRIPS_SCHEMA}
    columns = {f.name: f.dataType for schema in schemas.values() for f in schema}
    stacked = None
    for name, schema in schemas.items():
        rows = read_master(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
        rows = rows.select(
            F.lit(name).alias("source"),
            *((F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()),
        )
        stacked = rows if stacked is None else stacked.union(rows)
    return stacked
