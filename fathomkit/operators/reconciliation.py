"""The sensor table against the loggers' own exports, sample by sample."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.schema import SIGNAL_COLUMNS
from fathomkit.session import computed_once

SENT_RUNS = 1_000_000  # run ids of up to this many runs are sent to every executor


def compare_samples(table: DataFrame, exports: DataFrame) -> DataFrame:
    """``run_id, seq, in_table, in_exports, changed``: one row per sample of either side.

    A shared sample is ``changed`` if a signal has values on both sides but none in
    common. The least and greatest values of both sides settle that for nearly all
    samples; only where they leave it open are single values compared. Values of runs
    that were never exported have nothing to be compared with and don't move. Rows
    without a run or a counter are left out.
    """
    side = lambda rows, stored: rows.where("run_id IS NOT NULL AND seq IS NOT NULL").select(
        "run_id", "seq", *SIGNAL_COLUMNS, F.lit(stored).alias("stored"))
    runs = computed_once(exports.select("run_id").where("run_id IS NOT NULL").distinct())
    runs = F.broadcast(runs) if runs.count() <= SENT_RUNS else runs
    stored = side(table, True)
    rows = stored.join(runs, "run_id", "left_semi").unionByName(side(exports, False))
    alone = stored.join(runs, "run_id", "left_anti").select("run_id", "seq").distinct().select(
        "run_id", "seq", F.lit(True).alias("in_table"), F.lit(False).alias("in_exports"), F.lit(False).alias("changed"))
    aggregates = [F.max("stored").alias("in_table"), F.max(~F.col("stored")).alias("in_exports")]
    apart, unsettled = [], []
    for c in SIGNAL_COLUMNS:
        for name, value in (("t", F.when(F.col("stored"), F.col(c))), ("e", F.when(~F.col("stored"), F.col(c)))):
            aggregates += [F.min(value).alias(f"{c}_{name}0"), F.max(value).alias(f"{c}_{name}1")]
        t0, t1, e0, e1 = (F.col(f"{c}_{end}") for end in ("t0", "t1", "e0", "e1"))
        apart.append(F.coalesce((t1 < e0) | (e1 < t0), F.lit(False)))
        unsettled.append(F.coalesce(~((t1 < e0) | (e1 < t0) | (t0 == e0) | (t1 == e1) | (t0 == e1) | (t1 == e0)), F.lit(False)))
    samples = computed_once(rows.groupBy("run_id", "seq").agg(*aggregates).select(
        "run_id", "seq", "in_table", "in_exports", reduce(or_, apart).alias("apart"), reduce(or_, unsettled).alias("unsettled")))

    values = (rows.join(samples.where("unsettled AND NOT apart").select("run_id", "seq"), ["run_id", "seq"], "left_semi")
              .unpivot(["run_id", "seq", "stored"], SIGNAL_COLUMNS, "signal", "value").where("value IS NOT NULL"))
    sides = values.groupBy("run_id", "seq", "signal", "value").agg(F.max("stored").alias("t"), F.max(~F.col("stored")).alias("e"))
    differ = (sides.groupBy("run_id", "seq", "signal").agg(F.max("t").alias("t"), F.max("e").alias("e"), F.max(F.col("t") & F.col("e")).alias("both"))
              .where("t AND e AND NOT both").select("run_id", "seq").distinct().withColumn("differs", F.lit(True)))
    return samples.join(differ, ["run_id", "seq"], "left").select(
        "run_id", "seq", "in_table", "in_exports", (F.col("apart") | F.coalesce("differs", F.lit(False))).alias("changed")).unionByName(alone)


def reconcile_runs(samples: DataFrame) -> DataFrame:
    """Per run the samples of each side, those shared, missing from the table, and changed."""
    stored, exported = F.col("in_table"), F.col("in_exports")
    return samples.groupBy("run_id").agg(
        F.count_if(stored).alias("table_samples"), F.count_if(exported).alias("export_samples"),
        F.count_if(stored & exported).alias("shared_samples"), F.count_if(~stored).alias("missing_samples"),
        F.count_if("changed").alias("changed_samples"))


def missing_rows(samples: DataFrame, exports: DataFrame) -> DataFrame:
    """The exports' rows of samples that never reached the table."""
    return exports.join(samples.where("NOT in_table").select("run_id", "seq"), ["run_id", "seq"], "left_semi").select(exports.columns)
