"""Places where vehicles park, found as clusters of parked pings.

Positions become points in space, where a great-circle distance is a straight one
and no meridian or pole is special.  They are dealt into cubes so small that all
points of a cube are linked, so a cube is one node however many pings it holds.
Two cubes near each other are linked if any two of their points are; that is
decided on bounding boxes, which are halved only where they leave it open.
Pings themselves are never paired or gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.measures import zero_if_null
from fleetline.functions.states import is_stopped
from fleetline.operators.components import connected_components

AXES = ("x", "y", "z")
#: Boxes are halved at most this often; by then they are smaller than a nanometre.
HALVINGS = 40


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _points(pings: DataFrame, side_km: float, cfg: FleetConfig) -> DataFrame:
    """``pings`` with coordinates x, y and z, in sides of a cube from the Earth's centre."""
    lat, lon, scale = F.radians("latitude"), F.radians("longitude"), F.lit(cfg.earth_radius_km / side_km)
    return pings.withColumns(
        {"x": scale * F.cos(lat) * F.cos(lon), "y": scale * F.cos(lat) * F.sin(lon), "z": scale * F.sin(lat)}
    )


def _boxes(points: DataFrame, halvings: int) -> DataFrame:
    """Per cube and box of it: the bounds of its points, and one of them."""
    scale = float(2**halvings)
    box = F.struct(*(F.floor(F.col(a) * scale).alias(a) for a in AXES))
    return (
        points.groupBy("cube", box.alias("box"))
        .agg(
            F.struct(*(F.min(a).alias(a) for a in AXES)).alias("low"),
            F.struct(*(F.max(a).alias(a) for a in AXES)).alias("high"),
            F.min(F.struct(*AXES)).alias("point"),
        )
        .withColumn("outer", F.struct(*(F.floor(F.col(f"box.{a}") / 2).alias(a) for a in AXES)))
    )


def _judged(pairs: DataFrame, reach: float) -> DataFrame:
    """Adds ``linked`` and ``open`` to pairs of boxes ``p`` and ``q``."""
    square = reach * reach
    gap = _total([F.pow(F.greatest(F.col(f"q.low.{a}") - F.col(f"p.high.{a}"), F.col(f"p.low.{a}") - F.col(f"q.high.{a}"), F.lit(0.0)), 2) for a in AXES])
    span = _total([F.pow(F.greatest(F.col(f"q.high.{a}") - F.col(f"p.low.{a}"), F.col(f"p.high.{a}") - F.col(f"q.low.{a}")), 2) for a in AXES])
    apart = _total([F.pow(F.col(f"q.point.{a}") - F.col(f"p.point.{a}"), 2) for a in AXES])
    linked = (span <= square) | (apart <= square)
    return pairs.withColumns({"linked": linked, "open": ~linked & (gap <= square)})


def linked_cubes(points: DataFrame, reach: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs ``(a, b)`` of cubes that hold two points at most ``reach`` apart.

    ``points`` has the cube's id and x, y and z, in sides of a cube.
    """
    around = math.ceil(reach)
    steps = range(-around, around + 1)
    # Half of the neighbours, so that each pair is met once.
    offsets = [(i, j, k) for i in steps for j in steps for k in steps if (i, j, k) > (0, 0, 0)]
    boxes = keep(_boxes(points, 0))
    moved = F.explode(F.array(*(F.struct(*(F.lit(d).alias(a) for d, a in zip(o, AXES, strict=True))) for o in offsets)))
    here = boxes.select(F.struct("cube", "box", "low", "high", "point").alias("p"), moved.alias("step"))
    there = boxes.select(F.struct("cube", "box", "low", "high", "point").alias("q"))
    near = reduce(lambda c, a: c & (F.col(f"q.box.{a}") == F.col(f"p.box.{a}") + F.col(f"step.{a}")), AXES, F.lit(True))
    pairs = keep(_judged(here.join(there, near).drop("step"), reach))
    found = []
    for halvings in range(1, HALVINGS + 1):
        links = pairs.where("linked").select(F.col("p.cube").alias("a"), F.col("q.cube").alias("b")).distinct()
        found.append(links)
        undecided = pairs.where("open").select(
            *(F.struct(f"{s}.cube", f"{s}.box").alias(s) for s in "pq")
        ).join(links, (F.col("p.cube") == F.col("a")) & (F.col("q.cube") == F.col("b")), "left_anti")
        undecided = keep(undecided)
        if undecided.isEmpty():
            break
        asked = undecided.select(F.explode(F.array("p.cube", "q.cube")).alias("cube")).distinct()
        inner = keep(_boxes(points.join(asked, "cube", "left_semi"), halvings))
        for s in "pq":
            side = inner.select(F.struct("cube", "outer").alias("k"), F.struct("cube", "box", "low", "high", "point").alias("inside"))
            undecided = undecided.join(side, (F.col(f"{s}.cube") == F.col("k.cube")) & (F.col(f"{s}.box") == F.col("k.outer")))
            undecided = undecided.withColumn(s, F.col("inside")).drop("k", "inside")
        pairs = keep(_judged(undecided, reach))
    return reduce(DataFrame.union, found).distinct()


def parking_sites(
    metrics: DataFrame, keep: Callable[[DataFrame], DataFrame], link_km: float = 0.1, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per site: parked pings joined by steps of at most ``link_km``, whoever sent them.

    The anchor is the site's least position, the centre the mean of its pings.
    A ping whose position is not finite is a site of its own.
    """
    # The straight distance that belongs to link_km on the ground, and cubes of which it is the diagonal.
    chord = 2 * cfg.earth_radius_km * math.sin(min(link_km / (2 * cfg.earth_radius_km), math.pi / 2))
    side = chord / math.sqrt(3) * (1 - 1e-9)
    measures = ["vehicle_id", "latitude", "longitude", "time_to_prev_secs", "event_timestamp"]
    parked = metrics.where(is_stopped()).select(measures)
    finite = F.abs(F.col("latitude") + F.col("longitude")) < float("inf")
    placed = _points(parked.where(finite), side, cfg)
    place = [F.floor(a).alias(f"c{a}") for a in AXES]

    def totals(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(keys).agg(
            F.min("anchor").alias("anchor"),
            *(F.sum(c).alias(c) for c in ("lat", "lon", "pings", "secs")),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    single = placed.select(
        *place,
        "vehicle_id",
        F.struct("latitude", "longitude").alias("anchor"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.lit(1).alias("pings"),
        zero_if_null("time_to_prev_secs", "long").alias("secs"),
        F.col("event_timestamp").alias("first_seen"),
        F.col("event_timestamp").alias("last_seen"),
    )
    keys = [f"c{a}" for a in AXES]
    by_vehicle = keep(totals(single, [*keys, "vehicle_id"]))
    cubes = keep(by_vehicle.select(keys).distinct().withColumn("cube", F.monotonically_increasing_id()))
    points = keep(placed.select(*place, *AXES).distinct().join(cubes, keys).select("cube", *AXES))
    sites = connected_components(linked_cubes(points, chord / side, keep), keep)

    joined = by_vehicle.join(cubes, keys).join(sites, F.col("cube") == F.col("node"), "left")
    joined = joined.withColumn("site", F.coalesce("component", "cube"))
    vehicles = totals(joined, ["site", "vehicle_id"]).withColumn("vehicles", F.lit(1))
    found = totals(vehicles, ["site"]).join(vehicles.groupBy("site").agg(F.sum("vehicles").alias("vehicles")), "site")
    columns = {
        "anchor_lat": F.col("anchor.latitude"),
        "anchor_lon": F.col("anchor.longitude"),
        "centre_lat": F.col("lat") / F.col("pings"),
        "centre_lon": F.col("lon") / F.col("pings"),
        "pings": F.col("pings").cast("long"),
        "vehicles": F.col("vehicles").cast("long"),
        "parked_hours": F.col("secs") / 3600,
        "first_seen": F.col("first_seen"),
        "last_seen": F.col("last_seen"),
    }
    alone = _alone(parked.where(~finite))
    return found.select(*(c.alias(name) for name, c in columns.items())).unionByName(alone)


def _alone(pings: DataFrame) -> DataFrame:
    """Every ping as a site."""
    return pings.select(
        *(F.col(c).alias(f"{kind}_{c[:3]}") for kind in ("anchor", "centre") for c in ("latitude", "longitude")),
        F.lit(1).cast("long").alias("pings"),
        F.lit(1).cast("long").alias("vehicles"),
        (zero_if_null("time_to_prev_secs", "long") / 3600).alias("parked_hours"),
        F.col("event_timestamp").alias("first_seen"),
        F.col("event_timestamp").alias("last_seen"),
    )
