"""Audit counts, the data-quality log and views of the rejected rows.

Counts are one-row aggregates, one pass per source, combined by stacking and
folding the rows rather than by joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.operators.cleaning import has_required_fields, has_valid_speed, registry_ids
from fleetline.operators.joins import bounded_broadcast
from fleetline.schemas import CLEAN_COLUMNS, RAW_TELEMETRY_SCHEMA


def known_vehicle_ids(vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct registry ids flagged ``_known``, broadcast when provably small."""
    known = registry_ids(vehicles).distinct().withColumn("_known", F.lit(True))
    return bounded_broadcast(known, cfg.broadcast_row_limit)


def with_registry_flag(raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig, known=None) -> DataFrame:
    """Raw rows plus ``_known``: the vehicle id is exactly a registry id.

    Registry ids are made distinct first so the left join never multiplies.
    """
    if known is None:
        known = known_vehicle_ids(vehicles, cfg)
    return raw.join(known, "vehicle_id", "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    )


def _one_row(*rows: DataFrame) -> DataFrame:
    """Combine one-row tables of counts, all named differently, into one row.

    The rows are stacked, with nulls for the columns they lack, and folded with
    ``max``: every input is computed once, with no join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def telemetry_fault_counts(
    raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, known=None
) -> DataFrame:
    """Per-fault counts over raw pings, one aggregate pass.

    ``orphan_records`` follows SQL ``NOT IN``: non-null ids absent from the
    registry, and 0 as soon as the registry holds a null id.
    """
    flagged = with_registry_flag(raw, vehicles, cfg, known)
    unknown = F.col("vehicle_id").isNotNull() & ~F.col("_known")
    valid = has_required_fields() & has_valid_speed() & F.col("_known")
    return flagged.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(~has_required_fields()).alias("null_field_records"),
        F.count_if(F.col("speed_kmph") < 0).alias("negative_speed_records"),
        F.count_if(F.col("speed_kmph").isNull()).alias("null_speed_records"),
        F.count_if(unknown).alias("unknown_vehicle_records"),
        F.count_if(valid).alias("valid_records"),
    )


def telemetry_reject_counts(
    raw: DataFrame, vehicles: DataFrame, clean: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, known=None
) -> DataFrame:
    """Fault counts with clean rows, removed and residual reported duplicates."""
    row = _one_row(
        telemetry_fault_counts(raw, vehicles, cfg, known),
        vehicles.agg(F.count_if(F.col("vehicle_id").isNull()).alias("registry_null_ids")),
        clean.agg(F.count(F.lit(1)).alias("clean_records")),
    )
    orphan = F.when(F.col("registry_null_ids") > 0, F.lit(0)).otherwise(F.col("unknown_vehicle_records"))
    return row.select(
        F.col("raw_records"),
        F.col("null_field_records"),
        F.col("negative_speed_records"),
        F.col("null_speed_records"),
        orphan.cast("long").alias("orphan_records"),
        F.col("valid_records"),
        F.col("clean_records"),
        (F.col("valid_records") - F.col("clean_records")).alias("duplicates_removed"),
        F.greatest(
            F.col("raw_records")
            - F.col("negative_speed_records")
            - F.col("null_field_records")
            - orphan
            - F.col("clean_records"),
            F.lit(0),
        )
        .cast("long")
        .alias("reported_duplicates"),
    )


MASTERS = ("vehicles", "drivers", "customers", "trips")


MASTER_REQUIRED = {
    "vehicles": ("vehicle_id", "vehicle_type"),
    "drivers": ("driver_id",),
    "customers": ("customer_id",),
    "trips": ("trip_id", "vehicle_id"),
}


def _required(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def master_reject_counts(masters: dict[str, DataFrame]) -> DataFrame:
    """Raw, kept and rejected rows per master, each master counted in one pass.

    Kept rows are those the dimension (or clean trip) table keeps: every
    required key field present.
    """
    base = None
    for name in MASTERS:
        row = masters[name].agg(
            F.count(F.lit(1)).cast("long").alias("raw_records"),
            F.count_if(_required(MASTER_REQUIRED[name])).cast("long").alias("clean_records"),
        ).select(F.lit(name).alias("source"), "raw_records", "clean_records")
        base = row if base is None else base.unionByName(row)
    return base.withColumn(
        "rejected_records", F.col("raw_records") - F.col("clean_records")
    )


SOURCE_FILES = {
    "telemetry_events": "telemetry_events.parquet",
    "vehicles": "vehicles.csv",
    "drivers": "drivers.csv",
    "customers": "customers.csv",
    "trips": "trips.csv",
}


def data_quality_log(rejects: DataFrame, master_counts: DataFrame, processed_at: str) -> DataFrame:
    """The thirteen audit rows: five extracts, four telemetry checks, four masters.

    ``rejects`` is the one-row telemetry reject summary and ``master_counts``
    the four-row master summary; ``processed_at`` is one ISO timestamp text
    for the whole run.  Everything comes from those two small tables.
    """
    tel_file = SOURCE_FILES["telemetry_events"]
    master_file = {m: SOURCE_FILES[m] for m in MASTERS}

    def row(source_file, stage, total, rejected, reason, order):
        return F.struct(
            source_file.alias("source_file"),
            F.lit(stage).alias("stage"),
            total.cast("long").alias("total_records"),
            rejected.cast("long").alias("rejected_records"),
            reason.alias("rejection_reason"),
            F.lit(order).alias("_o"),
        )

    tel_total = F.col("raw_records")
    checks = [
        ("CLEAN - null fields", "null_field_records", "null vehicle/timestamp/GPS"),
        ("CLEAN - negative speed", "negative_speed_records", "negative speed_kmph"),
        ("CLEAN - orphan vehicles", "orphan_records", "vehicle not in vehicles.csv"),
        ("CLEAN - duplicate event_id", "reported_duplicates", "kept first by timestamp"),
    ]
    telemetry_rows = rejects.select(
        F.inline(
            F.array(
                row(F.lit(tel_file), "EXTRACT", tel_total, F.lit(0), F.lit(""), 0),
                *[
                    row(F.lit(tel_file), st, tel_total, F.col(c), F.lit(r), 10 + i)
                    for i, (st, c, r) in enumerate(checks)
                ],
            )
        )
    )
    file_of = F.lit(None).cast("string")
    order_of = F.lit(None).cast("int")
    for i, m in enumerate(MASTERS):
        file_of = F.when(F.col("source") == m, F.lit(master_file[m])).otherwise(file_of)
        order_of = F.when(F.col("source") == m, F.lit(i)).otherwise(order_of)
    reason = F.when(F.col("rejected_records") > 0, F.lit("null key fields")).otherwise(F.lit(""))
    master_rows = master_counts.select(
        F.inline(
            F.array(
                row(file_of, "EXTRACT", F.col("raw_records"), F.lit(0), F.lit(""), 1 + order_of),
                row(file_of, "CLEAN", F.col("raw_records"), F.col("rejected_records"), reason, 20 + order_of),
            )
        )
    )
    return (
        telemetry_rows.unionByName(master_rows)
        .orderBy("_o")
        .drop("_o")
        .withColumn("processed_at", F.lit(processed_at))
    )


#: Exact copies of a quarantined row are listed in steps of this many.
COPIES_AT_ONCE = 10_000


def telemetry_quarantine(
    raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, known=None
) -> DataFrame:
    """Every raw row the cleaning drops, with all reasons that apply.

    Invalid rows pass straight through.  Repeats among the valid rows are a
    multiset difference by aggregation: every row counts +1 and, per event id,
    the kept row counts -1 (the copy with the earliest ``ingested_at`` among
    those equal to the kept row), summed per distinct full row.  Both steps are
    decomposable aggregates, so a group holding a large share of the rows is
    combined map-side.  Only events that come more than once take part: their ids
    are counted by hash first, and a chance match merely adds an event with
    nothing to drop.
    """
    all_cols = RAW_TELEMETRY_SCHEMA.names
    flagged = with_registry_flag(raw, vehicles, cfg, known)
    is_valid = F.coalesce(has_required_fields() & has_valid_speed() & F.col("_known"), F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(~has_required_fields(), F.lit("null_fields")),
            F.when(F.col("speed_kmph") < 0, F.lit("negative_speed")),
            F.when(F.col("speed_kmph").isNull(), F.lit("null_speed")),
            F.when(F.col("vehicle_id").isNotNull() & ~F.col("_known"), F.lit("orphan_vehicle")),
        )
    )
    invalid = flagged.where(~is_valid).select(*all_cols, reasons.alias("reasons"))

    valid = flagged.where(is_valid).select(*all_cols, F.xxhash64("event_id").alias("_code"))
    repeated = valid.groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_code")
    # A hash takes a fraction of the memory of the ids that the limit is meant for.
    repeated = bounded_broadcast(repeated, 4 * cfg.broadcast_row_limit)
    valid = valid.join(repeated, "_code", "left_semi").select(all_cols)
    order = ["event_timestamp"] + [c for c in CLEAN_COLUMNS if c != "event_timestamp"] + ["ingested_at"]
    kept = valid.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_k")).select([F.col("_k." + c) for c in all_cols])
    repeats = (
        valid.withColumn("_w", F.lit(1))
        .unionByName(kept.withColumn("_w", F.lit(-1)))
        .groupBy(*all_cols)
        .agg(F.sum("_w").alias("_n"))
        .where(F.col("_n") > 0)
        # In two steps, so that no array grows with the number of copies.
        .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES_AT_ONCE, "_n") - 1)))
        .select(*all_cols, F.array(F.lit("duplicate_event")).alias("reasons"))
    )
    return invalid.unionByName(repeats)


def duplicate_event_report(valid: DataFrame) -> DataFrame:
    """Event ids with two or more valid rows (null ids form one group).

    ``identical`` compares the smallest and largest row of the group under
    row ordering, which are equal exactly when all rows are equal.
    """
    row = F.struct(*[F.col(c) for c in CLEAN_COLUMNS])
    return (
        valid.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_distinct("event_timestamp").alias("distinct_timestamps"),
            F.min("event_timestamp").alias("kept_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where(F.col("valid_rows") >= 2)
        .select(
            "event_id",
            F.col("valid_rows").cast("long"),
            F.col("distinct_timestamps").cast("long"),
            "kept_timestamp",
            "last_timestamp",
            (F.col("_lo") == F.col("_hi")).alias("identical"),
        )
    )


def master_key_repeats(masters: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Master keys listed on two or more rows, telling exact repeats from conflicts."""
    out = None
    for name in MASTERS:
        df, key = masters[name]
        rows = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
            )
            .where(F.col("row_count") >= 2)
            .select(
                F.lit(name).alias("source"),
                "key_value",
                F.col("row_count").cast("long"),
                F.col("distinct_rows").cast("long"),
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out
