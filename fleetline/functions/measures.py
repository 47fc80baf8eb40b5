"""Rounding and null handling of aggregated measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_up(x, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` places.

    Scaling first and rounding the scaled double to an integer rounds on the
    binary value (1.005 stays 1.0 because it is stored as 1.00499...), which is
    what a reader of the double expects; Spark's decimal-based ``round`` would
    give 1.01.
    """
    scale = float(10**digits)
    return F.round(_c(x) * scale, 0) / scale


def zero_if_null(x, kind: str = "double") -> Column:
    """Replace a null measure by zero of the given type."""
    return F.coalesce(_c(x).cast(kind), F.lit(0).cast(kind))
