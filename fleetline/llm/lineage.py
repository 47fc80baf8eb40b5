"""Cutting lineage through storage that every executor reaches."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder.

    The folder is the one that ``spark.checkpoint.dir`` names.  Where neither
    that setting nor a checkpoint folder exists, a local master gets a
    temporary folder of its own; on a cluster that is an error, since
    executors could not see each other's files.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
