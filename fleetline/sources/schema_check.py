"""Compare the columns each source really has with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetline.schemas import DECLARED_SCHEMAS
from fleetline.sources.tables import source_path

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def _found_schema(spark: SparkSession, path: str) -> T.StructType:
    if path.endswith(".csv"):
        # A CSV header carries names only; every column is text until cast.
        header = spark.read.option("header", True).csv(path).schema
        return T.StructType([T.StructField(f.name, T.StringType()) for f in header])
    return spark.read.parquet(path).schema


def compare_schemas(source: str, declared: T.StructType, found: T.StructType) -> list:
    """Rows of the check for one source: declared columns first, then extras."""
    found_types = {f.name: f.dataType.simpleString() for f in found}
    declared_names = {f.name for f in declared}
    rows = []
    for f in declared:
        want = f.dataType.simpleString()
        have = found_types.get(f.name)
        if have is None:
            status = "missing"
        elif have == want:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((source, f.name, want, have, status))
    for f in found:
        if f.name not in declared_names:
            rows.append((source, f.name, None, f.dataType.simpleString(), "extra"))
    return rows


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared or found column of each source, with its status.

    Only file footers and headers are read, so the check costs the same at any
    data volume and can run before the job starts.
    """
    rows = []
    for name, declared in DECLARED_SCHEMAS.items():
        found = _found_schema(spark, source_path(spark, source_dir, name))
        rows.extend(compare_schemas(name, declared, found))
    return spark.createDataFrame(rows, CHECK_SCHEMA)
