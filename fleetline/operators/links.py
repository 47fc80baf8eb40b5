"""Checks of the keys that link the published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Table, key column, and the table that the key should be found in.
LINKS = (
    ("fact_trip_summary", "vehicle_id", "dim_vehicle"),
    ("fact_daily_vehicle_summary", "vehicle_id", "dim_vehicle"),
    ("fact_anomaly_events", "vehicle_id", "dim_vehicle"),
    ("dim_driver", "vehicle_id", "dim_vehicle"),
    ("fact_trip_summary", "driver_id", "dim_driver"),
    ("fact_anomaly_events", "driver_id", "dim_driver"),
    ("fact_daily_vehicle_summary", "date_id", "dim_date"),
    ("fact_anomaly_events", "date_id", "dim_date"),
    ("dim_vehicle", "customer_id", "dim_customer"),
)


def star_schema_link_check(spark: SparkSession, database: str) -> DataFrame:
    """One row per link between the tables of ``database``: how many rows match none or several.

    Rows are first counted by key on both sides, so a key that many rows share
    costs one row in the join.
    """
    def checked(source: str, key: str, target: str) -> DataFrame:
        rows = spark.table(f"{database}.{source}").groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
        found = spark.table(f"{database}.{target}").groupBy(F.col(key).alias("to_key")).agg(F.count("*").alias("matches"))
        present, matches = F.col("key").isNotNull(), F.coalesce("matches", F.lit(0))

        def total(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

        return rows.join(found, F.col("key") == F.col("to_key"), "left").agg(
            F.lit(source).alias("from_table"),
            F.lit(key).alias("key_column"),
            F.lit(target).alias("to_table"),
            total(F.lit(True)).alias("row_count"),
            total(~present).alias("null_keys"),
            total(present & (matches == 0)).alias("unmatched_rows"),
            total(matches > 1).alias("multiplied_rows"),
        )

    return reduce(DataFrame.union, (checked(*link) for link in LINKS))
