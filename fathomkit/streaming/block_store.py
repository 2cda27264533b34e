"""Telemetry in blocks, for streaming jobs whose results look back on earlier samples.

A block is a day of one run; samples without a time sort last and form blocks of
counters. What a job computes for a block only changes when samples arrive in it,
or so shortly before it that its own samples look back on them. Counts of samples
per block tell which blocks these are, and which ones before them hold the samples
looked back on. A batch reads those blocks and no others, however much telemetry the
store holds; of the rest it only sees the counts. They also tell how long the runs in
these blocks are, so putting samples in order needs no counting of its own.

Everything is written by batch, so a repeated batch replaces what its first attempt
wrote. New results count once the list of the blocks they renew is written, at last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathomkit.functions.sequencing import Sequencing, time_micros
from fathomkit.schema import CANONICAL_SCHEMA, conform
from fathomkit.session import folder_reader
from fathomkit.streaming.files import folder_names, spread_folders

DAY_MICROS = 86_400_000_000
UNTIMED = 2**40  # first block of samples without a time, after every day
UNTIMED_ROWS = 1_000_000
PARTS = 4  # folders a day's runs are spread over; with many more, opening files takes longer than reading them

BLOCK = "run_id string, kind string, block long"
COUNTS = f"{BLOCK}, part string, samples long, lookback int, batch_id long"
SCOPE = f"{BLOCK}, part string, renewed boolean, batch_id long"
RENEWED = f"{BLOCK}, batch_id long"
ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA) + ", part string, batch_id long"


@dataclass(frozen=True)
class Samples:
    """The samples one kind of result is computed from, and how many earlier ones each looks back on."""

    of: Callable[[DataFrame], DataFrame]
    lookback: int


class BlockStore:
    """Keeps telemetry and results below ``root``.

    ``kinds`` names the kinds of results; ``columns`` are the columns of a result
    (DDL) besides its run, kind and block.
    """

    def __init__(self, spark: SparkSession, root: str, kinds: dict[str, Samples], columns: str, block_micros: int = DAY_MICROS):
        self.spark, self.root, self.kinds, self.block_micros = spark, root, kinds, block_micros
        self.results_schema = f"{BLOCK}, {columns}, part string, batch_id long"

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``block``, which follows the order of time and counter."""
        day = F.floor(time_micros() / self.block_micros)
        return rows.withColumn("block", F.coalesce(day, UNTIMED + F.floor(F.coalesce("seq", F.lit(2**62)) / UNTIMED_ROWS)))

    def process(self, batch: DataFrame, batch_id: int, compute: Callable[[DataFrame, DataFrame, Sequencing], DataFrame]) -> DataFrame:
        """Store a batch and renew the results it changes; returns the blocks it read.

        ``compute`` gets telemetry rows, the results that earlier batches left for the
        same days, and how to put the rows in order; it returns results with ``run_id``,
        ``kind`` and ``block``.
        """
        rows = self.in_blocks(conform(batch)).withColumn("part", _part())
        self._write("rows", rows.drop("block"), batch_id, "part")
        counts = [self.in_blocks(kind.of(rows)).groupBy("run_id", "block").agg(F.count(F.lit(1)).alias("samples"))
                  .select("run_id", F.lit(name).alias("kind"), "block", _part().alias("part"), "samples", F.lit(kind.lookback).alias("lookback"))
                  for name, kind in self.kinds.items()]
        self._write("counts", _union(counts), batch_id)
        self._write("scopes", self._scope(batch_id), batch_id)
        scope = self.scope(batch_id)
        keys = ["run_id", "kind", "block"]
        renewed = scope.where("renewed").select(*keys)
        results = compute(self.rows_of(scope), self.earlier_results(scope, batch_id), self.sequencing(scope)).join(renewed, keys, "left_semi")
        self._write("results", results.withColumn("part", _part()), batch_id, "part", small=True)
        self._write("renewed", renewed, batch_id)
        return scope

    def scope(self, batch_id: int) -> DataFrame:
        """The blocks that a batch read, and whether it renewed their results."""
        return self._read("scopes", SCOPE, [f"batch_id={batch_id}"])

    def rows_of(self, scope: DataFrame) -> DataFrame:
        """All telemetry stored so far for the blocks of ``scope``; other days' files aren't opened."""
        rows = self.in_blocks(self._read("rows", ROWS, _folders(scope)))
        return rows.join(scope.select("run_id", "block").distinct(), ["run_id", "block"], "left_semi").select(*CANONICAL_SCHEMA.fieldNames())

    def sequencing(self, scope: DataFrame) -> Sequencing:
        """How to put the samples of ``rows_of(scope)`` in order: their numbers are known from the counts."""
        counts = self._read("counts", COUNTS).join(scope.select("run_id", "block").distinct(), ["run_id", "block"], "left_semi")
        runs = counts.groupBy("kind", "run_id").agg(F.sum("samples").alias("samples"))
        kinds = runs.groupBy("kind").agg(F.max("samples").alias("longest"), F.sum("samples").alias("all"))
        sizes = kinds.agg(F.max("longest").alias("longest"), F.max("all").alias("all")).first()
        return Sequencing(longest_run=sizes["longest"] or 0, all_rows=sizes["all"] or 0)

    def earlier_results(self, scope: DataFrame, batch_id: int) -> DataFrame:
        """Results of earlier batches for the days of ``scope``, also those replaced since."""
        return self._read("results", self.results_schema, _folders(scope.where("renewed"))).where(F.col("batch_id") < batch_id)

    def results(self) -> DataFrame:
        """The present results: of each block, those of the last batch that renewed it."""
        last = self._read("renewed", RENEWED).groupBy("run_id", "kind", "block").agg(F.max("batch_id").alias("batch_id"))
        return self._read("results", self.results_schema).join(last, ["run_id", "kind", "block", "batch_id"], "left_semi")

    def _scope(self, batch_id: int) -> DataFrame:
        counts = self._read("counts", COUNTS)
        touched = counts.where(F.col("batch_id") == batch_id).select("run_id", "kind").distinct()
        blocks = counts.join(touched, ["run_id", "kind"], "left_semi").groupBy("run_id", "kind", "block", "part", "lookback").agg(
            F.sum("samples").alias("samples"), (F.max("batch_id") == batch_id).alias("new"))
        in_order = Window.partitionBy("run_id", "kind").orderBy("block")
        before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
        placed = blocks.withColumn("end", F.sum("samples").over(in_order)).withColumn("start", F.col("end") - F.col("samples"))
        changed_to = F.max(F.when(F.col("new"), F.col("end"))).over(before)
        placed = placed.withColumn("renewed", F.col("new") | F.coalesce(F.col("start") - changed_to < F.col("lookback"), F.lit(False)))
        needed_from = F.min(F.when(F.col("renewed"), F.col("start"))).over(after)
        placed = placed.withColumn("needed", F.col("renewed") | F.coalesce(needed_from - F.col("end") < F.col("lookback"), F.lit(False)))
        return placed.where("needed").select("run_id", "kind", "block", "part", "renewed")

    def _write(self, table: str, rows: DataFrame, batch_id: int, *by: str, small: bool = False) -> None:
        """Write a batch's rows in folders; ``small`` are few rows for many folders."""
        folders = [*by, "batch_id"]
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows = spread_folders(rows, *folders) if small else rows.hint("rebalance", *folders)
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(f"{self.root}/{table}"))

    def _read(self, table: str, schema: str, folders: list[str] | None = None) -> DataFrame:
        path = f"{self.root}/{table}"
        present = [f for f in folder_names(self.spark, path) if "=" in f]
        if folders is not None:
            present = sorted({*present} & {*folders})
        if not present:
            return self.spark.createDataFrame([], schema)
        paths = [path] if folders is None else [f"{path}/{f}" for f in present]
        return folder_reader(self.spark).schema(schema).option("basePath", path).parquet(*paths)


def _part():
    return F.concat_ws("_", "block", F.pmod(F.xxhash64("run_id"), F.lit(PARTS)))


def _folders(scope: DataFrame) -> list[str]:
    """Folders of the scope's blocks: at most ``PARTS`` for each day that a batch touches."""
    return [f"part={r.part}" for r in scope.select("part").distinct().toLocalIterator()]


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first
