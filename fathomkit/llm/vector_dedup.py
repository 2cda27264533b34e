"""Near-duplicate vectors by cosine, found with small-world graphs.

Equal vectors become one node. The nodes are dealt into shards that fit in a
task, each shard gets a navigable small-world graph, and every node is searched
in every shard. A sample of the searches is compared with all vectors of the
shard; while they miss too much of their links on average, however many each has,
the search beam is widened. Where even a wide beam misses too much, the task
compares its vectors with the whole shard. Whatever is found is verified in double
precision.
"""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.llm import small_world
from fathomkit.llm.components import connected_components, local_stars
from fathomkit.llm.storage import saved

SHARD_BYTES = 64 << 20  # of vectors in one graph
QUERY_BLOCK = 32_768  # vectors that one task searches in one graph
FIRST_BEAM, LAST_BEAM = 32, 512  # a wider beam costs more than comparing with all
COMPARED = 64  # vectors compared with a whole shard at a time
AUDITED = 256  # searches of each task that are compared with all vectors of the shard
AUDIT_RECALL = 0.99
SLACK = 1e-5  # single precision finds candidates this far below the threshold; double precision decides
PAIRS_HELD = 2_000_000


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what is linked.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns per row ``vec_id``, ``n_links`` (other vectors
    linked to it), ``component_id`` (smallest id reachable) and ``kept`` (it is
    that vector). Vectors that are null, empty, all zero or hold a null or a
    non-finite number link with nothing, nor does a row without an id. Vectors of
    different length are never linked.
    """
    rows = vectors.select("vec_id", "embedding")
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    valid = rows.where(usable)
    nodes = saved(valid.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                  .withColumn("size", F.size("embedding")), "vectors")
    found = saved(_search_all(nodes, min_cosine), "vector-links")
    links = found.where("n_links IS NOT NULL").groupBy("node").agg(F.sum("n_links").alias("links"))
    groups = connected_components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    judged = saved(nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id")), "vector-groups")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return valid.join(judged, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search_all(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Rows ``node, n_links`` with what a shard adds to a node's links, and ``node, other`` that connect nodes."""
    sizes = nodes.groupBy("size").count().select(
        "size", F.ceil(F.col("count") * F.col("size") * 8 / SHARD_BYTES).cast("int").alias("shards"),
        F.ceil(F.col("count") / QUERY_BLOCK).cast("int").alias("blocks"))
    placed = nodes.join(sizes, "size")
    members = placed.withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))
    graphs = members.select("size", "shard", "blocks", "node", "copies", "embedding") \
        .groupBy("size", "shard").applyInArrow(_build, "size int, shard int, blocks int, graph binary")
    graphs = saved(graphs, "vector-graphs").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    queries = placed.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    keys = ["size", "shard", "block"]
    return queries.select(*keys, "node", "embedding").groupBy(*keys).cogroup(
        graphs.select(*keys, "graph").groupBy(*keys)).applyInArrow(
        partial(_search, min_cosine), "node long, other long, n_links long")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(raw: np.ndarray) -> np.ndarray:
    wide = raw.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)  # keeps the squares of huge and tiny values finite
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    """The graph of one shard, its vectors in an order that only depends on their ids."""
    node = table["node"].to_numpy()
    order = np.random.default_rng(0).permutation(len(node))[np.argsort(np.argsort(node))]
    raw, node = _matrix(table["embedding"])[np.argsort(order)], node[np.argsort(order)]
    copies = table["copies"].to_numpy()[np.argsort(order)]
    layers = small_world.build(_unit(raw).astype(np.float32)).layers
    first = {k: table[k][:1] for k in ("size", "shard", "blocks")}
    return pa.table(first | {"graph": pa.array([pickle.dumps((raw, node, copies, layers))], pa.binary())})


def _search(min_cosine: float, queries: pa.Table, graph: pa.Table) -> pa.Table:
    raw, node, copies, layers = pickle.loads(graph["graph"][0].as_py())
    exact = _unit(raw)
    world = small_world.SmallWorld(exact.astype(np.float32), layers)
    asked, wanted = queries["node"].to_numpy(), _unit(_matrix(queries["embedding"]))
    near = wanted.astype(np.float32)
    beam = _audited_beam(world, node, near, asked, min_cosine)
    counts, pairs, held = np.zeros(len(asked), np.int64), [], 0
    for at in range(0, len(asked), small_world.BATCH):
        batch = near[at : at + small_world.BATCH]
        for k, found in enumerate(_linked(world, batch, beam, min_cosine - SLACK), at):
            found = found[(exact[found] @ wanted[k] >= min_cosine) & (node[found] != asked[k])]
            counts[k] = copies[found].sum()
            pairs.append((np.full(len(found), asked[k]), node[found]))
            held += len(found)
            if held > PAIRS_HELD:
                pairs = [local_stars(*map(np.concatenate, zip(*pairs)))]
                held = len(pairs[0][0])
    a, b = local_stars(*map(np.concatenate, zip(*pairs)))
    some = counts > 0
    nothing = lambda n: pa.nulls(n, pa.int64())
    return pa.table({
        "node": pa.chunked_array([pa.array(a, pa.int64()), pa.array(asked[some], pa.int64())]),
        "other": pa.chunked_array([pa.array(b, pa.int64()), nothing(int(some.sum()))]),
        "n_links": pa.chunked_array([nothing(len(a)), pa.array(counts[some], pa.int64())])})


def _linked(world: small_world.SmallWorld, queries: np.ndarray, beam: int | None, least: float) -> list[np.ndarray]:
    """Per query all vectors at least that similar: those in the beam, and on from them through links.

    Without a beam, queries are compared with every vector.
    """
    out = []
    if beam is None:
        for at in range(0, len(queries), COMPARED):
            out += [np.flatnonzero(row >= least) for row in queries[at : at + COMPARED] @ world.vectors.T]
        return out
    apart = queries @ world.vectors[world.unlisted].T >= least
    for query, ids, also in zip(queries, world.search(queries, beam), apart):
        ids = ids[ids >= 0]
        seeds = np.union1d(ids[world.vectors[ids] @ query >= least], world.unlisted[also])
        out.append(world.spread(query, seeds, least) if len(seeds) else seeds)
    return out


def _audited_beam(world: small_world.SmallWorld, node: np.ndarray, queries: np.ndarray, asked: np.ndarray, min_cosine: float) -> int | None:
    """The narrowest beam, doubled from the first, with which sampled searches find nearly all their links on average.

    None if no beam does.

    Searches without a link to another vector don't count, and the others count
    alike, so a large group can't hide what small ones miss.
    """
    step = max(1, len(queries) // AUDITED)
    there = [np.flatnonzero((world.vectors @ q >= min_cosine) & (node != own)) for q, own in zip(queries[::step], asked[::step])]
    sample, there = queries[::step][[len(t) > 0 for t in there]], [t for t in there if len(t)]
    beam = FIRST_BEAM
    while beam <= LAST_BEAM:
        found = _linked(world, sample, beam, min_cosine - SLACK) if there else []
        if not there or np.mean([np.isin(t, f).mean() for t, f in zip(there, found)]) >= AUDIT_RECALL:
            return beam
        beam *= 2
    return None
