"""Join helpers with a checked broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small, master-sized)
    side and stops there.  A larger side is returned unmarked, so Spark plans
    a shuffle join for it (adaptive execution may still broadcast it when the
    runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
