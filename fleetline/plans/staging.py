"""Materialising shared intermediates once per run.

The clean pings and the per-ping metrics feed many outputs.  Spark cannot
share such subplans across outputs that prune columns differently, so left
lazy they would be recomputed, shuffles included, for every consumer.  A
``Stager`` writes each shared table once as Parquet under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) and reads it back: the
lineage is cut, a lost executor costs a re-read rather than a recompute, and
later scans still get column pruning, filter pushdown and real statistics.
When the session names no checkpoint folder the table is persisted in
memory and on executor disk instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    The configured ``spark.checkpoint.dir`` is preferred over the context's
    checkpoint folder, which Spark suffixes with a per-session id, so that
    published output lands in the same place run after run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir() or None


class Stager:
    """Writes shared tables of one run under a folder of its own."""

    def __init__(self, spark: SparkSession, enabled: bool = True):
        self.spark = spark
        self.enabled = enabled
        root = checkpoint_root(spark) if enabled else None
        self.run_dir = f"{root.rstrip('/')}/fleetline-{uuid.uuid4().hex}" if root else None
        self.persisted: list[DataFrame] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` computed once: a written table when possible, else persisted.

        A disabled stager still persists, since callers rely on the result
        being computed once.
        """
        if not self.enabled:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.persisted.append(kept)
            return kept
        if self.run_dir is None:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.persisted.append(kept)
            return kept
        path = f"{self.run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and written, for jobs whose passes build on one another.

        Persisted tables would carry the plans of all earlier passes along.  A
        session without a checkpoint folder gets a temporary one if it is local.
        """
        if self.run_dir is None:
            if not self.spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            self.run_dir = tempfile.mkdtemp(prefix="fleetline-")
        path = f"{self.run_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Drop the shared tables: persisted copies and this run's own folder.

        Call it once every output that reads them has been written.
        """
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()
        if self.run_dir:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.run_dir)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
