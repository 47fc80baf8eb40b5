"""Daily vehicle figures that changed after they had been reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.schemas import DAILY_FACT_COLUMNS

MEASURES = [c for c in DAILY_FACT_COLUMNS if c not in ("date_id", "vehicle_id")]


def restated_vehicle_days(before: DataFrame, after: DataFrame, first_open_date: int) -> DataFrame:
    """Vehicle-days before ``first_open_date`` (yyyymmdd) whose measures differ between two daily facts.

    ``change`` says whether only the later fact has the day (added), only the
    earlier one (removed), or both with other figures (changed).
    """
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.where(F.col("date_id") < first_open_date).select(
            "date_id", "vehicle_id", F.lit(True).alias(name), *(F.col(m).alias(f"{m}_{name}") for m in MEASURES)
        )

    both = side(before, "before").join(side(after, "after"), ["date_id", "vehicle_id"], "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    same = F.lit(True)
    for m in MEASURES:
        same &= F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    return both.withColumn("change", change).where(~same | (F.col("change") != "changed")).select(
        "date_id", "vehicle_id", "change", *(f"{m}_{s}" for m in MEASURES for s in ("before", "after"))
    )
