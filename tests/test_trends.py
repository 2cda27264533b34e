"""Trends of vehicles against every pair of runs, compared one by one."""

from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathomkit.functions import pair_slopes
from fathomkit.operators.trends import run_measures, vehicle_trends
from fathomkit.plans.tables import sensor_table
from support import data_dir


def _plain(points, unit):
    slopes = [(w - v) / ((u - t) / unit) for (t, v), (u, w) in combinations(sorted(points), 2) if u != t]
    return (len(points), median(slopes), sum(s > 0 for s in slopes) / len(slopes)) if slopes else None


def test_median_slopes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pair_slopes, "BLOCK_POINTS", 40)
    monkeypatch.setattr(pair_slopes, "STRIPE", 7)
    rng = np.random.default_rng(5)
    groups = {
        "long": [(int(t), float(v)) for t, v in zip(rng.integers(0, 500, 300), rng.normal(size=300))],
        "level": [(t, 2.0) for t in range(50)],  # every slope is zero
        "copies": [(1, 1.0)] * 200 + [(3, 0.5)],
        "two": [(1, 1.0), (5, -3.0)], "same time": [(1, 1.0), (1, 2.0)], "one": [(1, 1.0)],
    }
    points = spark.createDataFrame([(g, t, v) for g, ps in groups.items() for t, v in ps], "g string, t long, v double")
    got = {r.g: (r.points, r.median_slope, r.rising_share) for r in pair_slopes.median_slopes(points, ["g"], 2.0).collect()}
    want = {g: _plain(ps, 2.0) for g, ps in groups.items()}
    assert got.keys() == {g for g, w in want.items() if w}
    for g in got:
        assert got[g] == pytest.approx(want[g], rel=1e-12), g


def test_vehicle_trends_equal_all_pairs(spark):
    rows = sensor_table(spark, data_dir("sf0.001"))
    rows = rows.withColumn("run_id", F.when(F.col("run_id").startswith("sub02"), F.translate("run_id", "-", "_")).otherwise(F.col("run_id")))
    starts = {r.run_id: r.t for r in rows.groupBy("run_id").agg(F.min(F.unix_micros("timestamp_utc")).alias("t")).collect()}
    points = {}
    for r in run_measures(rows).where("v IS NOT NULL").collect():
        vehicle = r.run_id.split("-")[0] if "-" in r.run_id else None
        points.setdefault((vehicle, r.measure), []).append((starts[r.run_id], r.v))
    want = {k: w for k, ps in points.items() if (w := _plain(ps, 86_400e6))}
    got = {(r.vehicle, r.measure): (r.runs, r.change_per_day, r.rising_share) for r in vehicle_trends(rows).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-12), k
