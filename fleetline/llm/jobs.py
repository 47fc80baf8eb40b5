"""The corpus operators applied to whole tables, one function per result.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns a lazily read DataFrame; preparatory passes such
as counting or model fitting run when it is called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import (
    decontamination,
    exact_copies,
    languages,
    line_spread,
    mixing,
    near_duplicates,
    page_text,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)

SHARDS = 40
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum.

    The law is ``rows``: shard sizes differ by one row at most.  ``size`` counts
    UTF-8 bytes plus 16 for the record; a null text has none and checksum 0.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, against its source's target."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, word_count(), ["doc_id", "text"])
    return mixed.select(
        "doc_id",
        "source",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "mix.copies",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document.

    Documents are linked from a Jaccard similarity of 0.8 of their 5-word runs.
    """
    return near_duplicates.link_near_duplicates(_table(spark, folder, "documents"), "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document, and whether they contaminate it."""
    marked = decontamination.mark_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share, and with repeated passages once."""
    cleaned = line_spread.remove_boilerplate(_table(spark, folder, "documents"), identity=("doc_id",))
    return cleaned.select("doc_id", "text", "removed_lines")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_by_line(_table(spark, folder, "documents"), "doc_id")


def held_out() -> Column:
    """A quarter of the documents, told by their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and its share in every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = languages.train_languages(docs.where(~held_out()))
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("languages.main").alias("lang_pred"),
        F.col("languages.share").alias("score"),
        "languages.shares",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    field = toxicity.train_field(toxicity.with_labels(docs.where(~held_out()), _table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), field).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    extracted = page_text.extract_text(pages, page_text.train_labeller(pages))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of them stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents"), "doc_id")
