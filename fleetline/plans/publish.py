"""Publishing the star schema: warehouse tables and CSV exports for BI tools.

Every write replaces the previous run's output (``mode("overwrite")``) and is
done by the executors; nothing is collected to the driver.  Each function
returns a small DataFrame that reads the written output back, so a caller can
check what landed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.plans.staging import checkpoint_root

# Text form of timestamps for stores without a timestamp type: ISO date and
# time separated by a space, with microseconds, which parses back exactly.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def timestamps_to_text(df: DataFrame) -> DataFrame:
    """Turn every timestamp column into ISO text, leaving other columns as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), TIMESTAMP_TEXT_FORMAT).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def default_output_root(spark: SparkSession) -> str:
    """Shared folder for published output: the checkpoint folder, or on a local master the warehouse."""
    root = checkpoint_root(spark)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_warehouse(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    fmt: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Replace each table in the store and return what was read back.

    ``target`` is a folder holding one table per name.  With ``database``
    the tables are also known to the catalog under that database.
    Formats without a timestamp type (``csv``, ``json``) get timestamps as
    ISO text.  Returns ``table_name, row_count, column_names``.
    """
    text_times = fmt in ("csv", "json")
    rows = []
    for name, df in tables.items():
        out = timestamps_to_text(df) if text_times else df
        writer = out.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        path = f"{target.rstrip('/')}/{name}"
        if database:
            writer.option("path", path).saveAsTable(f"{database}.{name}")
            back = spark.table(f"{database}.{name}")
        else:
            writer.save(path)
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.option("header", True)
            back = reader.load(path)
        rows.append(
            back.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(",".join(back.columns)).alias("column_names"),
            )
        )
    return _union(rows)


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write each table as CSV with one header line per file, replacing the last export.

    Timestamps become ISO text with microseconds; quotes are doubled, and
    leading or trailing spaces are kept by quoting.  Returns ``table_name,
    header, data_rows`` where data_rows counts the lines after the header of
    every file of the table.
    """
    rows = []
    for name, df in tables.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        timestamps_to_text(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        header = ",".join(df.columns)
        lines = spark.read.text(path).withColumn("_file", F.input_file_name())
        counts = lines.agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_distinct("_file").alias("_files"),
        )
        rows.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.lit(header).alias("header"),
                (F.col("_lines") - F.col("_files")).cast("long").alias("data_rows"),
            )
        )
    return _union(rows)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse an exported table back by column name and type.

    Quoted values may hold line breaks.  An empty field is null, a quoted empty
    one an empty text; Spark tells them apart if null has another mark.
    """
    text = spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0").schema(
        T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    ).csv(path)
    return text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
