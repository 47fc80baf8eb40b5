"""Mixing sources to target weights with a cap on repetition.

Every source has a weight and may be repeated up to ``max_epochs`` times.
Targets are filled like connected vessels: each gets the same level times its
weight, and sources at their cap stay there while the level of the others rises
until the whole amount is shared out.  That is where clamping sources and
resharing the excess by weight, over and over, comes to rest.

A source's target is a number of whole passes over its documents plus a part of
one.  The part takes documents in a seeded random order until its size is
reached, and one more document that fills the remaining gap best.  The point in
that order is found from sums over hash ranges; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.lineage import saved
from fleetline.operators.joins import bounded_broadcast

#: Hash ranges per source; exact sums are needed inside one of them only.
RANGES = 4096


def source_targets(sizes: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size, weight).

    The targets add up to all sizes.  The table has a row per source, so one
    task orders it.
    """
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    capped_before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(everyone) - capped_before) / weight_left)
        # The first source that its level leaves below the cap has the final one; later levels are lower.
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("final", F.max(F.when(F.col("open"), F.col("level"))).over(everyone))
        .withColumn("target", F.least(F.col("cap"), F.coalesce("final", F.lit(0.0)) * F.col("weight")))
        .drop("cap", "level", "open", "final")
    )


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for sources in code point order, null last, repeating ``weights``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def mix_sources(docs: DataFrame, size: Column, identity: list[str], seed: int = 17, max_epochs: float = 3.0) -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target and copies.

    ``copies`` says how often the mix takes the document.  ``identity`` names
    the columns that give a document its place in the random order; rows that
    agree on them are taken together.  A null source is a source, placed last.
    Rows of size 0 are taken with the whole passes.  An existing column named
    mix is replaced.
    """
    place = F.xxhash64(F.lit(seed), *identity)
    keyed = saved(docs.select("source", place.alias("place"), size.cast("long").alias("size")))
    ranged = keyed.withColumn("range", F.pmod("place", F.lit(RANGES)))
    sums = saved(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")))
    targets = source_targets(
        cyclic_weights(sums.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs
    ).drop("weight")
    plan = saved(
        targets.withColumn("passes", F.floor(F.col("target") / F.nullif("source_size", F.lit(0))))
        .withColumn("part", F.col("target") - F.col("passes") * F.col("source_size"))
        .na.fill(0, ["passes", "part"])
    )

    # The range in which each source's part ends, and what lies before it.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    plan_side = plan.select(F.col("source").alias("s"), "part")
    last = (
        sums.withColumn("before", before)
        .join(bounded_broadcast(plan_side, 200_000), F.col("source").eqNullSafe(F.col("s")))
        .where("before <= part AND part < before + size")
        .select("s", F.col("range").alias("r"), "before", "part")
    )
    inside = ranged.join(
        bounded_broadcast(last, 200_000), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))
    )
    order = Window.partitionBy("source").orderBy("place")
    up_to = F.col("before") + F.sum("size").over(order)
    ends = (
        inside.groupBy("source", "place", "before", "part", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn("up_to", F.when(up_to <= F.col("part"), up_to))
        .groupBy("source", "range", "before", "part")
        .agg(F.max_by("place", "up_to").alias("last_place"), F.max("up_to").alias("up_to"))
        .select(
            F.col("source").alias("s"),
            F.col("range").alias("last_range"),
            "last_place",
            (F.col("part") - F.coalesce("up_to", "before")).alias("gap"),
        )
    )
    cuts = saved(plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))

    def in_part(place: Column, cut: str) -> Column:
        bucket, last = F.pmod(place, F.lit(RANGES)), F.col(f"{cut}.last_range")
        return F.coalesce((bucket < last) | ((bucket == last) & (place <= F.col(f"{cut}.last_place"))), F.lit(False))

    # One more document, the one that fills the rest of the part best.
    cut_side = cuts.select(F.col("source").alias("s"), F.struct("last_range", "last_place", "gap").alias("cut"))
    misfit = F.abs(F.col("size") - F.col("cut.gap"))
    fillers = (
        keyed.groupBy("source", "place")
        .agg(F.sum("size").alias("size"))
        .join(bounded_broadcast(cut_side, 200_000), F.col("source").eqNullSafe(F.col("s")))
        .where(~in_part(F.col("place"), "cut") & (misfit < F.col("cut.gap")))
        .groupBy(F.col("source").alias("s"))
        .agg(F.min(F.struct(misfit, "place"))["place"].alias("filler"))
    )
    table = saved(
        cuts.join(fillers, F.col("source").eqNullSafe(F.col("s")), "left").select(
            F.struct(*cuts.columns, "filler").alias("_plan")
        )
    )
    extra = in_part(place, "_plan") | F.coalesce(place == F.col("_plan.filler"), F.lit(False))
    copies = F.col("_plan.passes") + (extra & (size > 0)).cast("long")
    joined = docs.join(bounded_broadcast(table, 200_000), F.col("source").eqNullSafe(F.col("_plan.source")), "left")
    mix = F.struct(size.cast("long").alias("size"), "_plan.source_size", "_plan.target", copies.alias("copies"))
    return joined.withColumn("mix", mix).select(*dict.fromkeys([*docs.columns, "mix"]))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, without ``mix``."""
    times = F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))
    return mixed.withColumn("mix", times).drop("mix")
