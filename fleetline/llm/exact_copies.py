"""Exact deduplication of texts through recipes of content-defined chunks.

A text is cut where its own words say so, so equal passages give equal chunks
wherever they stand.  Every distinct chunk gets an identifier; all contents of an
identifier are compared in full, and a longer digest takes over if two differ.
From then on a text is the ordered list of its chunk identifiers, its recipe, and
two texts are equal if their recipes are.  Long texts move once, as chunks that
each task has already reduced to distinct ones; copies are matched on recipes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved

#: A chunk has 128 to 4,096 characters and ends with a sentence or line whose last
#: letter is one of l to p or not ASCII; without such an end it has 4,096 characters.
CHUNK = r"(?s).{128,4096}?(?<=[l-p\P{ASCII}][.!?\n。！？])|.{1,4096}"

#: Digests that name chunks, each tried only if the one before gave two chunks one name.
IDENTIFIERS = (
    lambda chunk: F.unhex(F.md5(chunk.cast("binary"))),
    lambda chunk: F.unhex(F.sha2(chunk.cast("binary"), 256)),
)


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined again they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def verified_identifier(texts: DataFrame, identifiers: tuple[Callable[[Column], Column], ...] = IDENTIFIERS) -> Callable:
    """The first of ``identifiers`` that tells all chunks of ``texts(text)`` apart."""
    for identify in identifiers:
        contents = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
        distinct = contents.select(identify(F.col("chunk")).alias("name"), "chunk").distinct()
        if distinct.groupBy("name").agg(F.count("*").alias("contents")).where("contents > 1").isEmpty():
            return identify
    raise ValueError("two different chunks share every identifier")


def find_copies(docs: DataFrame, identity: str, text: str = "text", identifiers: tuple = IDENTIFIERS) -> DataFrame:
    """One row per document: ``identity``, keep_id, group_size, kept and text_sha256.

    Texts are equal if they agree in every character; a null text counts as
    empty.  Of equal texts the row with the greatest identity is kept, and
    ``keep_id`` is its identity.  Rows without identity come last; of rows that
    agree in text and identity one is kept.  A text of any length is read whole.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    identify = verified_identifier(docs.select(content.alias("text")), identifiers)
    rows = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(identity).alias("id"),
            F.sha2(content.cast("binary"), 256).alias("text_sha256"),
            F.transform(chunks(content), identify).alias("recipe"),
        )
    )
    groups = (
        rows.groupBy(F.col("recipe").alias("shared"))
        .agg(F.count("*").alias("size"), F.max(F.struct("id", "row")).alias("last"))
        .where("size > 1")
    )
    alone = F.col("last").isNull()
    return rows.join(groups, F.col("recipe") == F.col("shared"), "left").select(
        F.col("id").alias(identity),
        F.when(alone, F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, identity: str, text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, chosen as in ``find_copies``.

    Documents that stay are not shuffled, unless very many others go.
    """
    marks = saved(
        find_copies(docs, identity, text)
        .where("group_size > 1")
        .groupBy(F.col(identity).alias("_id"), F.col("text_sha256").alias("_sha256"))
        .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    )
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    same = F.col(identity).eqNullSafe(F.col("_id")) & (digest == F.col("_sha256"))
    single = docs.join(marks.where("NOT _kept OR _rows > 1"), same, "left_anti")
    repeated = docs.join(marks.where("_kept AND _rows > 1"), same, "left_semi")
    return single.union(repeated.withColumn("_content", F.coalesce(text, F.lit(""))).dropDuplicates([identity, "_content"]).drop("_content"))
