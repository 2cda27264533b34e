"""Vertical slices of the sensor table: one per signal or per column group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.schema import SIGNAL_COLUMNS

SLICE_IDS = ["timestamp_utc", "seq", "run_id", "source"]
GROUP_COLUMNS = ["group_name", "folder"] + SLICE_IDS + SIGNAL_COLUMNS


def split_by_signal(sensor: DataFrame) -> DataFrame:
    """One row per row and non-NULL signal: signal, ids, value (long form)."""
    long = sensor.unpivot(SLICE_IDS, SIGNAL_COLUMNS, "signal", "value")
    return (long.where(F.col("value").isNotNull())
            .select("signal", "timestamp_utc", "seq", "run_id", "source", "value"))


def split_by_groups(sensor: DataFrame, groups: list[tuple[str, str, list[str]]]) -> DataFrame:
    """One row per group and row with at least one member value.

    ``groups`` is [(group_name, folder, members)]. Each row is expanded into
    one entry per group in a single pass (no join), carrying the members'
    values and NULL for the other signals.
    """
    if not groups:
        return sensor.sparkSession.createDataFrame([], sensor.select(
            F.lit("").alias("group_name"), F.lit("").alias("folder"), *SLICE_IDS, *SIGNAL_COLUMNS).schema)
    entries = []
    for name, folder, members in groups:
        present = F.lit(False)
        for c in members:
            present = present | F.col(c).isNotNull()
        entries.append(F.struct(
            F.lit(name).alias("group_name"), F.lit(folder).alias("folder"), present.alias("_any"),
            *[(F.col(c) if c in members else F.lit(None).cast("double")).alias(c) for c in SIGNAL_COLUMNS]))
    exploded = sensor.select(*SLICE_IDS, F.explode(F.array(*entries)).alias("_g"))
    return (exploded.where(F.col("_g._any"))
            .select(F.col("_g.group_name").alias("group_name"), F.col("_g.folder").alias("folder"),
                    *SLICE_IDS, *[F.col(f"_g.{c}").alias(c) for c in SIGNAL_COLUMNS]))


SPLIT_MODES = ("column", "group", "keyword")


def split_sensor_data(sensor: DataFrame, mode: str,
                      groups: list[tuple[str, str, list[str]]] | None = None) -> DataFrame:
    """Vertical split by ``mode``: 'column' (one slice per signal), or 'group'
    / 'keyword' (column groups, which must be given as [(name, folder, members)]).

    The identifier columns must be present: a slice without them could not be
    joined back to its samples.
    """
    if mode not in SPLIT_MODES:
        raise ValueError(f"mode must be one of {SPLIT_MODES}, not {mode!r}")
    if not any(c in sensor.columns for c in SLICE_IDS):
        raise ValueError("no identifier column to keep in the slices")
    if mode == "column":
        return split_by_signal(sensor)
    if groups is None:
        raise ValueError(f"mode {mode!r} needs a group configuration")
    return split_by_groups(sensor, groups)
