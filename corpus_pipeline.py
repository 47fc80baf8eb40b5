"""The corpus pipeline: raw documents in, sharded training mix out.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result to the cluster's checkpoint folder and reads it back, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from fleetline.llm.jobs import SHARDS, word_count
from fleetline.llm.lineage import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the base rules or lie far outside their source's habits."""
    return quality_rules.judge_quality(docs).where("quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of every class of similar documents."""
    return near_duplicates.keep_one_of_each(docs, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    marked = decontamination.mark_contamination(docs, benchmark)
    return marked.where("NOT overlap.contaminated").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out documents until every source meets its target."""
    return mixing.repeat_documents(mixing.mix_sources(docs, word_count(), ["doc_id", "text"])).select(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds shard and slot to every row; copies of a document get slots of their own."""
    return sharding.assign_shards(docs, ["doc_id", "text"], SHARDS)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
