"""Connected components of links that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links`` (columns ``a``, ``b``).

    ``component_id`` is the smallest node that can be reached. Links may repeat,
    join a node to itself or come in either direction; those with a null end are
    ignored. No links give no rows.

    Every node in turn hands its larger, then its smaller neighbours to the
    smallest one it knows, until each component is a star around its smallest
    node. This takes a few rounds even for long chains, and never gathers a
    component in one place.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = saved(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        outward = _with_smallest(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        large = outward.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        inward = _with_smallest(saved(large.where("u > v").unionByName(edges.where("u = v")), "links"))
        small = inward.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = saved(small.select("e.*").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair ``u, v`` with ``m``, the smallest ``v`` of its ``u``.

    The smallest values are dealt out once more before the join: Spark then
    splits the rows of a node that has very many neighbours over several tasks.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).repartition(tasks)
    return pairs.join(smallest, "u")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as ``a``-``b``, from each node to the smallest it is connected to here.

    Tasks use it to send on fewer links than nodes, however many pairs they found.
    """
    names, ends = np.unique(np.stack([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(names))
    while True:  # spread the smallest node along the links until nothing changes
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = root != np.arange(len(names))
    return names[linked], names[root[linked]]
