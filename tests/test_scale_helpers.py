"""The skew-safe building blocks equal their plain single-window forms."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline.operators.numbering import number_rows
from fleetline.operators.sequence import add_time_slice, previous_values, running_sum

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("e", T.StringType()),
        T.StructField("v", T.LongType()),
    ]
)


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        k = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        t = base + dt.timedelta(seconds=rnd.randint(0, 20_000), microseconds=rnd.randint(0, 999_999))
        rows.append((k, t, None if i % 17 == 0 else "e%04d" % i, rnd.randint(0, 5)))
    return rows


def test_previous_values_match_plain_lag(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for width in (60, 600, 100_000):
        sliced = add_time_slice(df, "t", width)
        got = previous_values(sliced, "k", ["t", "e"], ["v", "t"], prefix="p_")
        w = Window.partitionBy("k").orderBy("t", "e")
        want = df.select("k", "t", "e", F.lag("v").over(w).alias("p_v"), F.lag("t").over(w).alias("p_t"))
        g = sorted(map(tuple, got.select("k", "t", "e", "p_v", "p_t").collect()), key=repr)
        assert g == sorted(map(tuple, want.collect()), key=repr)


def test_running_sum_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    sliced = add_time_slice(df, "t", 300)
    got = running_sum(sliced, "k", ["t", "e"], F.col("v"), "s")
    w = Window.partitionBy("k").orderBy("t", "e").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", "e", F.sum("v").over(w).alias("s"))
    g = sorted(map(tuple, got.select("k", "t", "e", "s").collect()), key=repr)
    assert g == sorted(map(tuple, want.collect()), key=repr)


def test_number_rows_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    for slices in (1, 3, 8):
        got = number_rows(df, [F.col("t"), F.col("e")], "n", slices)
        rows = got.orderBy("n").collect()
        assert [r.n for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r.t, r.e or "") for r in rows]
        assert keys == sorted(keys)


def test_slice_width_does_not_change_metrics_or_episodes(spark, data_root):
    import os
    from dataclasses import replace

    from fleetline.config import DEFAULT_CONFIG
    from fleetline.plans.model import FleetModel

    folder = os.path.join(data_root, "sf0.001")

    def tables(width):
        m = FleetModel.from_dir(spark, folder, replace(DEFAULT_CONFIG, sequence_bucket_secs=width),
                                stage_shared=False)
        metrics = sorted(map(tuple, m.telemetry_with_metrics.collect()), key=repr)
        episodes = sorted(map(tuple, m.idle_episodes.collect()), key=repr)
        m.release()
        return metrics, episodes

    wide = tables(10 ** 9)
    for width in (60, 300):
        assert tables(width) == wide, width
