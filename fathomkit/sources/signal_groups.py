"""Column group configuration: (config, group_name, entry) rows.

``exact`` entries name signal columns; ``keyword`` entries are substrings
matched case-insensitively against signal column names. Identifier columns
never join a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.functions.naming import safe_folder_name
from fathomkit.schema import SIGNAL_COLUMNS


def group_folder_names(groups: DataFrame) -> DataFrame:
    """Each configured (config, group_name) with the folder its slice uses."""
    return (groups.select("config", "group_name").distinct()
            .withColumn("folder", safe_folder_name(F.col("group_name"))))


def exact_membership(groups: DataFrame) -> DataFrame:
    """(group_name, column_name) for exact entries naming a signal column."""
    signals = F.array(*[F.lit(c) for c in SIGNAL_COLUMNS])
    return (groups.where((F.col("config") == "exact") & F.array_contains(signals, F.col("entry")))
            .select("group_name", F.col("entry").alias("column_name")).distinct())


def keyword_group_membership(groups: DataFrame) -> DataFrame:
    """(group_name, column_name) where a group keyword occurs in the column name."""
    signals = F.array(*[F.lit(c) for c in SIGNAL_COLUMNS])
    kw = groups.where((F.col("config") == "keyword") & F.col("entry").isNotNull())
    matched = kw.select("group_name", F.explode(F.filter(
        signals, lambda c: F.instr(F.lower(c), F.lower(F.col("entry"))) > 0)).alias("column_name"))
    return matched.distinct()


def collect_groups(membership: DataFrame) -> list[tuple[str, str, list[str]]]:
    """[(group_name, folder, [member columns in table order])] on the driver.

    The configuration is typed in by users, and each of its groups becomes one
    projection of the sensor table.
    """
    groups = (membership.withColumn("folder", safe_folder_name(F.col("group_name")))
              .groupBy("group_name", "folder").agg(F.collect_set("column_name").alias("members"))
              .orderBy("group_name", "folder"))
    return [(g["group_name"], g["folder"], [c for c in SIGNAL_COLUMNS if c in g["members"]]) for g in groups.collect()]
