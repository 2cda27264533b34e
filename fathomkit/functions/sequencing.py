"""Exact, skew-safe ordering of each run's samples.

Every per-run analysis orders a run's rows (by time, or by sample counter)
and looks back a fixed number of rows (LAG, 11-row frames) or keeps a
running total. ``Window.partitionBy("run_id")`` would send a whole run to one
task, and one run may hold a large share of all rows. Instead:

1. rows get a coarse bucket that is monotone in the sort order (an hour of
   time, or a block of counters);
2. a small table of row counts per (run, bucket) is prefix-summed; runs are
   cut into chunks of consecutive whole buckets holding about
   ``chunk_rows`` rows each; only runs of several chunks need this table, so it
   is small and rows look up their chunk where they are read;
3. a bucket also goes, as ``_halo`` rows, to every later chunk that starts
   within ``lookback`` rows after the bucket's end, so each chunk holds the
   rows its first ``lookback`` rows look back on;
4. rows are shuffled once, by (run, chunk), and windows run per chunk in
   sample order (``chunk_window()``); callers then drop halo rows.

A bucket may itself be hot (a source repeating one timestamp, a very high
sample rate, re-sent copies). Buckets holding more than half a chunk are split
into sub-buckets that keep the sort order: finer blocks of the first key down
to its exact value, then blocks of the second key, then blocks of a hash of the
row's own values, which orders tied rows everywhere, and for exact copies blocks
of a saved row id. Which buckets are hot is found when the query is built; the
row counts themselves belong to the query, so rows that arrive later are counted
when a stored query runs again.

LAG and ``ROWS k PRECEDING`` frames over a chunk equal the plain per-run
window. Running totals use a per-chunk partial sum plus the prefix of earlier
chunks' totals (``running_sum``). Rows equal in every sort key are ordered in
no fixed way, which is also true of the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fathomkit.session import computed_once

# Sort position given to NULL keys, and the first bucket of rows whose first
# sort key is NULL: after every bucket of real values.
LAST = 2**63 - 1
NULL_BUCKET = 2**62
# Each finer level of a hot bucket's first key divides the block width by this.
SPLIT_FACTOR = 4096
# Block widths tried on the second key of a hot group, coarse to exact.
SECOND_KEY_WIDTHS = (2**32, 2**16, 1)
# Widths tried on the hash of a row's values.
HASH_WIDTHS = (2**52, 2**32)
# Chunk tables of up to this many buckets (about 100 bytes each) are sent to every executor.
SENT_BUCKETS = 1_000_000
# Rows that a task puts in order in memory; tables with more rows are dealt to more tasks.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class Sequencing:
    """Sizes of the sequencing stages.

    chunk_rows bounds the rows one window task holds per run (a chunk may
    exceed it by one bucket); the bucket widths bound a bucket, the unit that
    is moved whole: at 10 samples per second, one hour is 36,000 rows.

    A caller that has counted the rows before passes how many the longest run and
    the whole table have at most. They aren't counted again if no run needs cutting.
    """

    chunk_rows: int = 2_000_000
    time_bucket_micros: int = 3_600_000_000
    seq_bucket: int = 36_000
    longest_run: int | None = None
    all_rows: int = 0


DEFAULT_SEQUENCING = Sequencing()

TIME_ORDER = "time"
SEQ_ORDER = "seq"


def time_micros(col: str = "timestamp_utc") -> Column:
    """Microseconds since the epoch; NULL stays NULL."""
    return F.unix_micros(F.col(col))


def _keys_and_bucket(order: str, cfg: Sequencing) -> tuple[Column, Column, Column]:
    t, seq = F.col("_t"), F.col("seq")
    if order == TIME_ORDER:
        first, second, width, second_width = t, seq, cfg.time_bucket_micros, cfg.seq_bucket
    elif order == SEQ_ORDER:
        first, second, width, second_width = seq, t, cfg.seq_bucket, cfg.time_bucket_micros
    else:
        raise ValueError(f"unknown order {order!r}")
    k1, k2 = F.coalesce(first, F.lit(LAST)), F.coalesce(second, F.lit(LAST))
    # Rows without a first key sort last, by the second key; they are
    # bucketed by blocks of it, so a run whose clock failed is still split.
    bucket = F.when(first.isNotNull(), F.floor(first / F.lit(width))).otherwise(
        F.lit(NULL_BUCKET) + F.floor(k2 / F.lit(second_width)))
    return k1, k2, bucket


def _split_levels(order: str, cfg: Sequencing) -> list[Column | None]:
    """Sub-keys for hot groups, coarse to fine; each is monotone in the sort
    order within the group it refines."""
    width = cfg.time_bucket_micros if order == TIME_ORDER else cfg.seq_bucket
    levels = []
    while width > 1:
        width = max(1, width // SPLIT_FACTOR)
        levels.append(F.expr(f"_k1 div {width}"))
    levels += [F.expr(f"_k2 div {w}") for w in SECOND_KEY_WIDTHS]
    levels += [F.floor(F.col("_k3") / w) for w in HASH_WIDTHS]
    levels.append(None)  # copies of one row: blocks of a saved row id
    return levels


def _null_safe(cols: list[str], prefix: str) -> list[Column]:
    return [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in cols]


def _sizes(counts: DataFrame, keys: list[str], chunk_rows: int) -> tuple[int, int, int]:
    """Rows of the largest group, the number of groups in runs of more than a chunk, and all rows."""
    runs = counts.groupBy(*keys).agg(F.max("_n").alias("_largest"), F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_groups"))
    sizes = runs.agg(F.max("_largest"), F.sum(F.when(F.col("_rows") > chunk_rows, F.col("_groups"))), F.sum("_rows")).first()
    return tuple(size or 0 for size in sizes)


def _split_hot_buckets(base: DataFrame, counts: DataFrame, keys: list[str], levels: list[Column | None],
                       limit: int, chunk_rows: int) -> tuple[DataFrame, DataFrame, list[str], int, int]:
    """Refine groups of ``counts`` holding more than ``limit`` rows, level by
    level, until none is left or the levels run out.

    Returns the rows with one column per level used (0 outside hot groups),
    the counts per final group, the group columns, how many groups the runs
    of more than a chunk have, and the number of all rows.
    """
    group = ["_b"]
    rows = base
    largest, groups, total = _sizes(counts, keys, chunk_rows)
    for i, level in enumerate(levels):
        if largest <= limit:
            break
        hot = computed_once(counts.where(F.col("_n") > F.lit(limit)).select(*keys, *group))
        name = f"_s{i}"
        flags = hot.select(*[F.col(c).alias(f"_h_{c}") for c in keys + group], F.lit(True).alias("_hot"))
        marked = (rows.join(flags, on=_null_safe(keys + group, "_h_"), how="left")
                  .drop(*[f"_h_{c}" for c in keys + group]))
        if level is None:
            # Copies are dealt out by a row id. It is saved once, so counting and
            # chunking see the same ids even if a task is rerun; blocks of
            # consecutive ids become the sub-buckets.
            tied = computed_once(marked.where(F.col("_hot")).drop("_hot")
                                 .withColumn(name, F.floor(F.monotonically_increasing_id() / limit)))
            marked = (marked.where(F.col("_hot").isNull()).drop("_hot")
                      .withColumn(name, F.lit(0).cast("long")).unionByName(tied))
            hot_rows = tied
        else:
            marked = marked.withColumn(name, F.when(F.col("_hot"), level).otherwise(F.lit(0).cast("long")))
            hot_rows = marked.where(F.col("_hot"))
        finer = hot_rows.groupBy(*keys, *group, name).agg(F.count(F.lit(1)).alias("_n"))
        cold = (counts.join(flags, on=_null_safe(keys + group, "_h_"), how="left")
                .where(F.col("_hot").isNull()).select(*keys, *group, F.lit(0).cast("long").alias(name), "_n"))
        counts = cold.unionByName(finer)
        rows = marked.drop("_hot")
        group.append(name)
        largest, groups, total = _sizes(counts, keys, chunk_rows)
    return rows, counts, group, groups, total


def _more_tasks(df: DataFrame, rows: int) -> list[int]:
    """The number of tasks for so many rows, if these are too many for the usual number."""
    tasks = -(-rows // TASK_ROWS)
    return [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def sequence(df: DataFrame, order: str = TIME_ORDER, lookback: int = 0,
             cfg: Sequencing | None = None, keys: tuple[str, ...] = ("run_id",),
             tie: Column | None = None) -> DataFrame:
    """Cut each run into chunks in sample order, with look-back rows.

    Adds ``_t`` (timestamp micros), the sort keys ``_k1``, ``_k2``, ``_k3``
    (NULL last; ``_k3`` is ``tie``, or a hash of the row's values, and orders rows
    equal in both keys), ``_chunk``, ``_halo`` (True on rows copied into a later
    chunk) and ``_cut`` (True on rows of runs that have several chunks). Hot buckets are looked for when this is called.
    """
    cfg = cfg or DEFAULT_SEQUENCING
    if lookback >= cfg.chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back")
    keys = list(keys)
    k1, k2, bucket = _keys_and_bucket(order, cfg)
    tie = F.xxhash64(*df.columns) if tie is None else tie
    if cfg.longest_run is not None and cfg.longest_run <= cfg.chunk_rows:
        whole = df.withColumns({"_cut": F.lit(False), "_chunk": F.lit(0).cast("long"), "_halo": F.lit(False)})
        moved = whole.repartition(*_more_tasks(df, cfg.all_rows), *keys)
        return moved.withColumn("_t", time_micros()).withColumn("_k1", k1).withColumn("_k2", k2).withColumn("_k3", tie)
    base = (df.withColumn("_t", time_micros()).withColumn("_k1", k1).withColumn("_k2", k2)
            .withColumn("_b", bucket).withColumn("_k3", tie))

    counts = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    base, counts, group, groups, total = _split_hot_buckets(base, counts, keys, _split_levels(order, cfg),
                                                            max(1, cfg.chunk_rows // 2), cfg.chunk_rows)

    w = Window.partitionBy(*keys).orderBy(*group)
    plan = (counts.withColumn("_start", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                   F.lit(0)))
            .withColumn("_c", F.expr(f"_start div {cfg.chunk_rows}")))
    own = F.struct(F.col("_c").alias("c"), F.lit(False).alias("h"))
    if lookback > 0:
        # The start of a later chunk is the start of one of the next `lookback`
        # buckets (each bucket has a row); chunks starting before this bucket's
        # end plus `lookback` rows need its rows.
        ahead = F.collect_list(F.struct(F.col("_start").alias("s"), F.col("_c").alias("c"))).over(
            w.rowsBetween(1, lookback))
        plan = plan.withColumn("_ahead", ahead)
        needs = F.filter("_ahead", lambda x: (x["c"] != F.col("_c"))
                         & (x["s"] < F.col("_start") + F.col("_n") + F.lit(lookback)))
        halo = F.transform(F.array_distinct(F.transform(needs, lambda x: x["c"])),
                           lambda c: F.struct(c.alias("c"), F.lit(True).alias("h")))
        targets = F.concat(F.array(own), halo)
    else:
        targets = F.array(own)
    # Runs of one chunk need no entry: what isn't found in the table is in chunk 0.
    plan = plan.withColumn("_last", F.max("_c").over(Window.partitionBy(*keys))).where(F.col("_last") > 0)
    plan = plan.select(*[F.col(c).alias(f"_p_{c}") for c in keys + group], targets.alias("_targets"))
    cond = _null_safe(keys, "_p_") + [F.col(c) == F.col(f"_p_{c}") for c in group]
    joined = base.join(F.broadcast(plan) if groups <= SENT_BUCKETS else plan, cond, "left")
    only = F.array(F.struct(F.lit(0).cast("long").alias("c"), F.lit(False).alias("h")))
    placed = joined.select(*df.columns, F.col("_targets").isNotNull().alias("_cut"),
                           F.explode(F.coalesce("_targets", only)).alias("_tg"))
    # Rows move without their sort keys, which are worked out again where they arrive.
    moved = placed.select(*df.columns, "_cut", F.col("_tg.c").alias("_chunk"), F.col("_tg.h").alias("_halo")).repartition(
        *_more_tasks(df, total), *keys, "_chunk")
    return moved.withColumn("_t", time_micros()).withColumn("_k1", k1).withColumn("_k2", k2).withColumn("_k3", tie)


def chunk_window(keys: tuple[str, ...] = ("run_id",), within: tuple[str, ...] = ()) -> WindowSpec:
    """Window over one chunk of a run in sample order, rows equal in all keys by ``within``."""
    return Window.partitionBy(*keys, "_chunk").orderBy("_k1", "_k2", "_k3", *within)


def order_key() -> Column:
    """Comparable sample-order key, for min_by / max_by."""
    return F.struct("_k1", "_k2", "_k3")


def rows_back(n: int, include_current: bool, keys: tuple[str, ...] = ("run_id",)) -> WindowSpec:
    """Frame of up to ``n`` earlier rows of the run, with or without this row."""
    return chunk_window(keys).rowsBetween(-n, 0 if include_current else -1)


def delta_seconds(w: WindowSpec | None = None) -> Column:
    """Seconds since the previous row of the run, exact to the microsecond."""
    w = w or chunk_window()
    return (F.col("_t") - F.lag("_t").over(w)) / F.lit(1_000_000.0)


def has_previous(w: WindowSpec | None = None) -> Column:
    """True when the row has an earlier row in its run."""
    return F.lag(F.lit(1)).over(w or chunk_window()).isNotNull()


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo"))


def running_sum(df: DataFrame, value: Column, name: str, keys: tuple[str, ...] = ("run_id",),
                within: tuple[str, ...] = (), longer: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = running SUM(value) over each run in sample order, ties ordered by ``within``.

    ``df`` holds sequenced rows without halo rows. NULL values add nothing;
    the total is NULL until the first non-NULL value, as SQL's running SUM.
    ``longer`` may pass the rows of ``df`` whose runs have several chunks; then
    the others aren't gone through twice.
    """
    keys = list(keys)
    upto = chunk_window(tuple(keys), within).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_v", value).withColumn("_local", F.sum("_v").over(upto))
    totals = (local if longer is None else longer.withColumn("_v", value)).groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_tot"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, "_chunk", F.sum("_tot").over(earlier).alias("_base"))
    if longer is None:
        joined = local.join(prefix, on=keys + ["_chunk"])
    else:
        carried = prefix.select(*[F.col(c).alias(f"_p_{c}") for c in keys + ["_chunk"]], "_base")
        joined = local.join(F.broadcast(carried), _null_safe(keys + ["_chunk"], "_p_"), "left").drop(*[f"_p_{c}" for c in keys + ["_chunk"]])
    total = (F.when(F.col("_base").isNull() & F.col("_local").isNull(), F.lit(None).cast("double"))
             .otherwise(F.coalesce(F.col("_base"), F.lit(0.0)) + F.coalesce(F.col("_local"), F.lit(0.0))))
    return joined.withColumn(name, total).drop("_v", "_local", "_base")
