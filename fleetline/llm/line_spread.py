"""Removal of boilerplate lines, told by how many sites they appear on.

For every line a HyperLogLog sketch collects the sites it was seen on.  Sketches
merge as partial aggregates, so neither a very common line nor a very large site
gathers in one task.  Lines whose estimate lies too near the threshold to decide
get an exact count of sites.  All of it is plain SQL functions.

Long lines are passages: nobody writes the same 50 words twice by chance, so two
sites are enough.  One occurrence of each passage stays, since it may be the text
of an article that others copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved
from fleetline.operators.joins import bounded_broadcast

#: Sketch size as a power of two; the standard error is 1.04 / 2 ** (this / 2).
SKETCH_BITS = 12

#: A line of more than 50 words is a passage.
PASSAGE = r"^\s*+(?:\S++\s++){50}\S"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, text: str, site: str, min_sites: int) -> DataFrame:
    """Lines found on ``min_sites`` sites or more, or on two if they are passages: line hash, passage.

    Blank lines never count, and a null site is no site.
    """
    lines = (
        docs.select(F.col(site).cast("string").alias("site"), F.explode_outer(_lines(F.col(text))).alias("line"))
        .where(r"site IS NOT NULL AND line RLIKE '\\S'")
        .select("site", F.xxhash64("line").alias("line"), F.col("line").rlike(PASSAGE).alias("passage"))
    )
    # Two sites differ exactly if the least and the greatest do, so passages need no estimate.
    sketched = lines.groupBy("line", "passage").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), (F.min("site") < F.max("site")).alias("shared")
    )
    # Four standard errors, and one site for rounding.
    doubt = 4 * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites + 1
    repeated = F.col("passage") & F.col("shared")
    spread = saved(
        sketched.select("line", "passage", repeated.alias("sure"), F.hll_sketch_estimate("sites").alias("n"))
        .where(F.col("sure") | (F.col("n") >= min_sites - doubt))
        .withColumn("sure", F.col("sure") | (F.col("n") > min_sites + doubt))
    )
    near = bounded_broadcast(spread.where("NOT sure").select("line"), 1_000_000)
    exact = lines.join(near, "line").select("line", "passage", "site").distinct().groupBy("line", "passage").agg(F.count("*").alias("n"))
    return saved(
        spread.where("sure").select("line", "passage").union(exact.where(F.col("n") >= min_sites).select("line", "passage"))
    )


def remove_boilerplate(
    docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10, identity: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` without lines that ``min_sites`` sites share, and with ``removed_lines``.

    Lines of over 50 words go if two sites share them, except for one occurrence.
    The columns ``identity`` tell copies of a text on one site apart; rows that
    agree in all of these are one document, and keep the same lines.

    The other lines keep their order.  A text of nothing but boilerplate becomes
    empty; a null text stays null with 0 lines removed.  Blank lines stay.  An
    existing column named removed_lines is replaced.
    """
    common = bounded_broadcast(boilerplate_lines(docs, text, site, min_sites), 1_000_000)
    key = F.md5(F.col(text).cast("binary"))
    row = F.xxhash64(site, *identity)
    # Per distinct text, so that the table stays small where many rows are copies.
    hits = saved(
        # Hashed before the split, so once for a text and not for each of its lines.
        docs.select(key.alias("key"), row.alias("row"), F.col(text).alias("text"))
        .select("key", "row", F.posexplode_outer(_lines(F.col("text"))).alias("place", "line"))
        .select("key", "row", "place", F.xxhash64("line").alias("line"))
        .join(common, "line")
        .groupBy("key", "place", "line", "passage")
        .agg(F.min("row").alias("row"))
    )
    # The occurrence that stays: the first one in the row with the least hashes.
    keepers = hits.where("passage").groupBy("line").agg(F.min(F.struct("key", "row", "place")).alias("keeper"))
    stays = (F.col("keeper.key") == F.col("key")) & (F.col("keeper.place") == F.col("place"))
    found = saved(
        hits.join(bounded_broadcast(keepers, 1_000_000), "line", "left")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.when(stays, F.col("row")).alias("row")))).alias("places"))
        .select(F.struct("key", "places").alias("_common"))
    )
    lines = _lines(F.col(text))
    ours = F.filter("_common.places", lambda hit: ~hit["row"].eqNullSafe(row))
    dropped = F.transform(ours, lambda hit: hit["place"])

    def without_dropped(lines: Column) -> Column:
        """The other lines, looked up by place: one pass, however many are dropped."""
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")

    # As an argument of a lambda function, the split text is computed once.
    kept = F.get(F.transform(F.array(lines), without_dropped), F.lit(0))
    joined = docs.join(bounded_broadcast(found, 200_000), key == F.col("_common.key"), "left")
    cleaned = F.when(F.col("_common").isNull(), F.col(text)).otherwise(kept)
    removed = F.when(F.col("_common").isNull(), 0).otherwise(F.size(dropped))
    return joined.withColumns({"removed_lines": removed.cast("long"), text: cleaned}).select(
        *dict.fromkeys([*docs.columns, "removed_lines"])
    )
