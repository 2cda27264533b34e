"""The median slope between the points of a group, a trend that single outliers don't move.

Every pair of points has a slope, but no pair leaves the task that computes it. Points
are dealt into blocks, each task compares two blocks, and only counts of slopes by their
leading bits are added up. Four rounds of 16 bits each lead to the exact median. The work
grows with the square of a group's points: 100,000 of them make five billion slopes a round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathomkit.session import computed_once

BLOCK_POINTS = 4096
STRIPE = 256  # points of one block compared with the other block at a time
LEVEL_BITS = 16
TURN = np.int64(2**63 - 1)
COUNTS = "array<struct<bits: long, slopes: long, rising: long>>"


def _turned() -> Callable[[np.ndarray], np.ndarray]:
    """Makes the bits of doubles integers in the same order, and back.

    Made on demand, as Spark sends such functions to workers that may lack this package.
    """
    return lambda bits: np.where(bits < 0, bits ^ TURN, bits)


def _count(unit: float, shift: int):
    """Slopes between two blocks whose higher bits are known, counted by their next ones."""
    turned = _turned()

    def count(t: pd.Series, v: pd.Series, t2: pd.Series, v2: pd.Series, same: pd.Series, bits: pd.Series) -> pd.Series:
        out = []
        for a, av, b, bv, own, known in zip(t, v, t2, v2, same, bits):
            found, rising = Counter(), Counter()
            for at in range(0, len(a), STRIPE):
                dt = b[None, :] - a[at:at + STRIPE, None]
                pairs = dt != 0
                if own:  # each pair of a block once
                    pairs &= np.arange(len(b))[None, :] > np.arange(at, at + len(dt))[:, None]
                slopes = (bv[None, :] - av[at:at + STRIPE, None])[pairs] / (dt[pairs] / unit) + 0.0  # turns -0.0 into 0.0
                keys = turned(slopes.view(np.int64))
                if shift + LEVEL_BITS < 64:
                    keys = keys[keys >> (shift + LEVEL_BITS) == known]
                for counts, some in ((found, keys), (rising, keys[keys > 0])):
                    prefixes, times = np.unique(some >> shift, return_counts=True)
                    counts.update(dict(zip(prefixes.tolist(), times.tolist())))
            out.append([{"bits": k, "slopes": n, "rising": rising[k]} for k, n in found.items()])
        return pd.Series(out)

    return F.pandas_udf(count, COUNTS)


def _slope():
    turned = _turned()

    def slope(keys: pd.Series) -> pd.Series:
        return pd.Series(turned(keys.to_numpy(np.int64)).view(np.float64))

    return F.pandas_udf(slope, "double")


def median_slopes(points: DataFrame, keys: list[str], unit: float = 1.0) -> DataFrame:
    """``keys``, ``points``, ``median_slope`` and ``rising_share`` of each group with two different ``t``.

    ``points`` has the non-NULL ``keys``, ``t`` (long) and ``v`` (finite double); slopes are
    per ``unit`` of ``t``. Of an even number of slopes, the median is the mean of the middle two.
    """
    points = computed_once(points.select(*keys, "t", "v"))
    sizes = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    dealt = points.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("t", "v"), F.ceil(F.col("points") / BLOCK_POINTS)))
    # Many equal points would share a block, so blocks are cut to size as well.
    place = F.row_number().over(Window.partitionBy(*keys, "block").orderBy("t", "v"))
    blocks = computed_once(dealt.withColumn("cut", F.floor(place / (4 * BLOCK_POINTS))).groupBy(*keys, "block", "cut").agg(
        F.collect_list(F.struct("t", "v")).alias("p")).select(*keys, F.struct("block", "cut").alias("id"), "p.t", "p.v"))
    others = blocks.select(*keys, F.col("id").alias("id2"), F.col("t").alias("t2"), F.col("v").alias("v2"))
    # Few rows, but much work each: a fixed number of partitions isn't merged by size.
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = blocks.join(others, keys).where("id <= id2")

    targets = sizes.select(*keys, "points", F.explode(F.array(F.lit(0), F.lit(1))).alias("upper"), F.lit(0).cast("long").alias("bits"))
    for shift in range(64 - LEVEL_BITS, -1, -LEVEL_BITS):
        count = _count(unit, shift)
        wanted = targets.select(*keys, "bits").distinct()
        found = pairs.join(wanted, keys).repartition(spread, *keys, "id", "id2", "bits").select(*keys, F.col("bits").alias("known"), F.explode(
            count("t", "v", "t2", "v2", F.col("id") == F.col("id2"), "bits")).alias("c"))
        found = found.groupBy(*keys, "known", "c.bits").agg(F.sum("c.slopes").alias("slopes"), F.sum("c.rising").alias("rising"))
        within = Window.partitionBy(*keys, "known")
        found = found.withColumn("upto", F.sum("slopes").over(within.orderBy("bits")))
        if shift == 64 - LEVEL_BITS:
            found = found.withColumns({"all": F.sum("slopes").over(within), "up": F.sum("rising").over(within)})
            targets = targets.withColumnRenamed("bits", "known").join(found, [*keys, "known"]).withColumn(
                "rank", F.expr("(all + 1 + upper) div 2")).withColumn("rising_share", F.col("up") / F.col("all"))
        else:
            targets = targets.withColumnRenamed("bits", "known").join(found, [*keys, "known"])
        targets = computed_once(targets.where("rank <= upto AND rank > upto - slopes").select(
            *keys, "points", "upper", "rising_share", "bits", (F.col("rank") - F.col("upto") + F.col("slopes")).alias("rank")))
    return targets.withColumn("slope", _slope()("bits")).groupBy(*keys, "points", "rising_share").agg(F.avg("slope").alias("median_slope"))
