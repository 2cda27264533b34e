"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with the generalised pigeonhole
principle. The bits are divided into partitions; if two fingerprints differ in
at most ``d`` bits and the partitions' thresholds add up to ``d - partitions + 1``,
then some partition differs in no more bits than its threshold. Bits that tend
to agree together share a partition, so that the others tell fingerprints apart,
and the thresholds are chosen by dynamic programming to give the fewest
candidates. Every candidate pair is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathomkit.llm.components import connected_components, local_stars
from fathomkit.llm.storage import saved

BITS = 64
HASH_SEED = 42
PARTITIONS = range(2, 7)  # numbers of partitions the planner weighs
PROBE_COST = 100  # sending one probe costs as much as comparing so many pairs
BLOCK = 4096  # fingerprints compared with as many others at a time

Plan = list[tuple[int, list[int]]]  # per partition its mask and the patterns of bits that may differ


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles, as a signed 64-bit integer.

    Repeated shingles count each time. A text with fewer words is one shingle; a
    null or blank text has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed, ones, n = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] or ends[-1:]
    for at in range(0, n, 1 << 16):
        h = np.array([hashed(joined[a : b - 1], HASH_SEED)
                      for a, b in zip(starts[at : at + (1 << 16)], last[at : at + (1 << 16)])], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` in column ``into`` (replaced if it exists)."""
    return docs.withColumn(into, F.udf(lambda text: fingerprint(text, shingle_words), "long")("text"))


def near_duplicates(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``fingerprints`` must be stored (it is read several times) and needs
    ``doc_id`` and ``fingerprint``; both may repeat. Returns these two with
    ``component_id``, the smallest ``doc_id`` of the group. A document without an
    id links nothing and has no component.
    """
    named = fingerprints.select("doc_id", "fingerprint").where("doc_id IS NOT NULL")
    # Equal fingerprints are one node, named by their smallest document.
    nodes = saved(named.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    groups = connected_components(close_pairs(nodes, max_distance))
    joined = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    # Stored, so that the join below may split the documents of one very common fingerprint.
    found = named.join(saved(joined, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")
    unnamed = fingerprints.where("doc_id IS NULL").select("doc_id", "fingerprint", F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(unnamed)


def close_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose distinct fingerprints differ in few enough bits.

    Within a group of candidates that is close together, links run to its
    smallest member instead of between all pairs.
    """
    plan = plan_partitions(*bit_statistics(nodes), max_distance)
    probes = F.array(*[F.struct(F.lit(p).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
                                .bitwiseXOR(F.lit(_signed(flip))).alias("key"), F.lit(flip == 0).alias("home"))
                       for p, (mask, flips) in enumerate(plan) for flip in flips])
    keyed = nodes.select("fingerprint", "node", F.explode(probes).alias("k")).select("k.*", "fingerprint", "node")
    # A key with many fingerprints becomes a grid of blocks: each home block meets each probe block once.
    large = saved(keyed.groupBy("part", "key").count().where(F.col("count") > BLOCK), "large-keys")
    sides = keyed.join(large, ["part", "key"], "left").withColumn(
        "blocks", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int"))
    own, every = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    asked = sides.select("part", "key", "fingerprint", "node", F.lit(False).alias("home"),
                         own.alias("probe_block"), F.explode(every).alias("home_block"))
    homes = sides.where("home").select("part", "key", "fingerprint", "node", "home",
                                       F.explode(every).alias("probe_block"), own.alias("home_block"))
    cell = ["part", "key", "probe_block", "home_block"]
    rows = asked.unionByName(homes).repartition(*cell).sortWithinPartitions(*cell)
    return rows.select(*cell, "home", "fingerprint", "node").mapInArrow(
        partial(_verify, max_distance), "a long, b long").distinct()


def _verify(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the probes and homes of each cell; cells arrive whole and one after the other."""
    found, size = [], 0
    for home, fingerprints, nodes in _cells(batches):
        found.append(_links(fingerprints[~home], nodes[~home], fingerprints[home], nodes[home], max_distance))
        size += len(found[-1][0]) + 1
        if size > 50_000:
            yield _link_batch(found)
            found, size = [], 0
    if found:
        yield _link_batch(found)


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(side) for side in zip(*found))
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    held: list[list[np.ndarray]] = []
    key = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        keys = np.stack([c.astype(np.int64) for c in columns[:4]])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), keys.shape[1]]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            this = tuple(keys[:, a])
            if held and this != key:
                yield tuple(np.concatenate(c) for c in zip(*held))
                held = []
            key = this
            held.append([c[a:b] for c in columns[4:]])
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _links(probes: np.ndarray, probe_nodes: np.ndarray, homes: np.ndarray, home_nodes: np.ndarray,
           max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest node it is connected to among these."""
    if len(probes) * len(homes) <= 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    probes, homes = probes.view(np.uint64), homes.view(np.uint64)  # bits of signed values are counted without the sign
    found = []
    step = max(1, (1 << 20) // max(1, len(homes)))
    for at in range(0, len(probes), step):
        close = np.bitwise_count(probes[at : at + step, None] ^ homes[None, :]) <= max_distance
        p, h = np.nonzero(close)
        found.append(np.stack([probe_nodes[at + p], home_nodes[h]]))
    return local_stars(*np.concatenate(found, axis=1))


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, over all of them."""
    sums = nodes.select("fingerprint").mapInArrow(_co_occurrence, "n long, row int, ones array<long>")
    rows = sums.groupBy("row").agg(F.sum("n").alias("n"), *[F.sum(F.col("ones")[j]).alias(f"b{j}") for j in range(BITS)])
    n, both = 0, np.zeros((BITS, BITS))
    for r in rows.collect():  # at most one row per bit
        n, both[r["row"]] = r["n"], [r[f"b{j}"] for j in range(BITS)]
    return n, both


def _co_occurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, both = 0, np.zeros((BITS, BITS))
    for batch in batches:
        bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").astype(np.float32)
        n, both = n + len(bits), both + bits.T @ bits
    yield pa.record_batch([pa.array([n] * BITS), pa.array(range(BITS), pa.int32()),
                           pa.array(both.astype(np.int64).tolist(), pa.list_(pa.int64()))], ["n", "row", "ones"])


def plan_partitions(n: int, both: np.ndarray, max_distance: int) -> Plan:
    """The cheapest partitions and thresholds for ``n`` fingerprints with these bit statistics."""
    n = max(1, n)
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((both / n - np.outer(share, share)) / np.outer(spread, spread))
    differs = 2 * share * (1 - share)  # how often two fingerprints differ in each bit
    best: tuple[float, Plan] = (np.inf, [])
    for parts in PARTITIONS:
        if parts > max_distance + 1:
            break
        groups = _correlated_groups(correlation, parts)
        cost, thresholds = _thresholds([differs[g] for g in groups], n, max_distance - parts + 1)
        if cost < best[0]:
            best = cost, [(sum(1 << int(b) for b in g), _flips(g, t)) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1] or [((1 << BITS) - 1, [0])]


def _correlated_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, each grown by the bit most correlated with it."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        rest = sorted(free)
        group = [max(rest, key=lambda b: correlation[b, rest].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: correlation[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _thresholds(differs: list[np.ndarray], n: int, total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 (not probed) that add up to ``total`` with the fewest estimated candidates."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for d in differs:
        chance = np.array([1.0])  # of two fingerprints differing in 0, 1, ... bits of this partition
        for p in d:
            chance = np.convolve(chance, [1 - p, p])
        probes, cost = 1.0, {-1: 0.0}
        for t in range(max(0, total + len(differs)) + 1):
            if t:
                probes += float(np.prod([(len(d) - i) / (i + 1) for i in range(t)]))
            cost[t] = n * probes * PROBE_COST + n * n / 2 * float(chance[: t + 1].sum())
        ways = [(s + t, c + cost[t], [*ts, t]) for s, (c, ts) in best.items() for t in cost]
        best = {}
        for s, c, ts in ways:
            if s not in best or c < best[s][0]:
                best[s] = c, ts
    return best[total]


def _flips(group: list[int], threshold: int) -> list[int]:
    """Every pattern of at most ``threshold`` set bits among the group's."""
    return [sum(1 << int(b) for b in bits) for t in range(threshold + 1) for bits in combinations(group, t)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
