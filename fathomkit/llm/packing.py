"""Packing documents into training sequences with few, repeated length patterns.

Documents are tokenized and cut at the sequence length. Which lengths share a
sequence is planned on the length histogram alone: patterns of up to three
lengths are fitted to it by non-negative least squares, their repeat counts are
rounded down, and what is left is packed best-fit. The histogram has at most one
entry per length, so the plan costs the same for any number of documents; the
documents are then dealt to the planned places by their rank among equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.encoding import ID_BYTES, text_encoder
from fathomkit.llm.rows import read_rows, write_batches

FIT_BINS = 512  # length classes the patterns are fitted on
RANK_GROUP = 10_000  # pieces of one length that are ranked together in one group

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())])
Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def cut_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``max_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; a null or blank text is the single
    token ``end_id``. Returns ``doc_id, piece, start, length, ids``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_cut, tokenizer_path, max_tokens, end_id), from_arrow_schema(PIECES))


def _cut(tokenizer_path: str, max_tokens: int, end_id: int,
         batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(ID_BYTES, "little")
    step = max_tokens * ID_BYTES

    def pieces() -> Iterator[tuple]:
        for doc_id, text in read_rows(batches):
            ids = encoder.encode(text) + end
            for k, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                yield doc_id, k, at // ID_BYTES, len(part) // ID_BYTES, part

    yield from write_batches(pieces(), PIECES)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` must be stored (it is read several times) and needs ``doc_id``,
    ``piece`` and ``length`` from 1 to ``max_tokens``; other columns stay, but for
    earlier places, which are replaced. Equal rows are placed one by one. No rows
    give no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most max_tokens rows
        counts[length] = n
    plan = plan_patterns(counts)
    # A frequent length is ranked in many groups, which follow one another.
    groups = F.array(*[F.lit(1 + int(n) // RANK_GROUP) for n in counts])
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), groups[F.col("length").cast("int")]))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = keyed.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_rank", F.row_number().over(in_group) - 1).join(first, ["length", "_group"])
    place = _place_udf(*_slots(plan))
    placed = ranked.withColumn("_place", place("length", F.col("_first") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def _slots(plan: list[Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per planned place, ordered by length and rank: first (length, rank) key, sequence, offset."""
    rows, used, sequence = [], {}, 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append(((length << 48) + rank, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    keys, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return keys, sequences, offsets


def _place_udf(keys: np.ndarray, sequences: np.ndarray, offsets: np.ndarray):
    """Looks up (length, rank) among the planned places."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        slot = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + wanted - keys[slot], "offset": offsets[slot]})

    return place


def plan_patterns(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use each length ``l`` exactly ``counts[l]`` times.

    ``counts`` is indexed by length, up to the sequence length.
    """
    size = len(counts) - 1
    left = counts.copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    width = max(1, size // FIT_BINS)
    bins = -(-np.arange(size + 1) // width)  # lengths rounded up, so that a fitted pattern never overflows
    plan += _fitted(left, bins, size // width)
    return plan + _best_fit(left, size)


def _fitted(left: np.ndarray, bins: np.ndarray, total: int) -> list[Pattern]:
    """Patterns of the rounded least-squares fit; takes what they use from ``left``."""
    have = np.bincount(bins, left, total + 1).astype(np.int64)
    patterns = [(a, total - a, 0) for a in range((total + 1) // 2, total) if have[a] and have[total - a]]
    patterns += [(a, b, total - a - b) for a in range(1, total) if have[a]
                 for b in range((total - a + 1) // 2, min(a, total - a - 1) + 1) if have[b] and have[total - a - b]]
    if not patterns:
        return []
    parts = np.array(patterns)
    repeats = nonnegative_fit(parts, have.astype(float))
    plan = []
    members = {b: [int(v) for v in np.flatnonzero(bins == b)] for b in set(parts[repeats >= 1].ravel().tolist()) if b}
    for k in np.argsort(-repeats):
        if repeats[k] < 1:
            break
        used = [int(b) for b in parts[k] if b]
        n = min(int(repeats[k]), *(int(have[b]) // used.count(b) for b in used))
        have[used] -= n * np.array([used.count(b) for b in used])
        while n:  # exact lengths: the longest of the first class go with the shortest of the others
            lengths = []
            for place, b in enumerate(used):
                order = reversed(members[b]) if place == 0 else members[b]
                lengths.append(next(v for v in order if left[v] > lengths.count(v)))
            same = min(n, *(int(left[v]) // lengths.count(v) for v in lengths))
            for v in lengths:
                left[v] -= same
            plan.append((tuple(lengths), same))
            n -= same
    return plan


def nonnegative_fit(parts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Repeat counts ``x >= 0`` of patterns that bring their part counts closest to ``target``.

    Row ``k`` of ``parts`` lists the (up to three) classes that pattern ``k``
    uses, 0 for none. Active-set least squares: patterns enter while they still
    reduce the squared error and leave when their count would turn negative.
    """
    weight = (parts > 0).astype(float)
    x, active = np.zeros(len(parts)), np.zeros(len(parts), bool)
    gram = np.zeros((0, 0))
    chosen: list[int] = []
    columns = np.zeros((0, len(target)))
    residual = target.copy()
    for _ in range(3 * len(target)):
        gain = (residual[parts] * weight).sum(1)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, target.max()):
            break
        column = np.bincount(parts[best], weight[best], len(target))
        cross = columns @ column
        gram = np.block([[gram, cross[:, None]], [cross[None, :], np.array([[column @ column + 1e-9]])]])
        columns = np.vstack([columns, column])
        chosen.append(best)
        active[best] = True
        while True:
            fit = np.linalg.solve(gram, columns @ target)
            now = x[chosen]
            if (fit > 0).all():
                x[chosen] = fit
                break
            low = fit <= 0
            step = np.min(now[low] / np.maximum(now[low] - fit[low], 1e-12))
            x[chosen] = now + step * (fit - now)
            keep = x[chosen] > 1e-9
            x[np.array(chosen)[~keep]] = 0
            active[np.array(chosen)[~keep]] = False
            chosen = [c for c, k in zip(chosen, keep) if k]
            gram, columns = gram[np.ix_(keep, keep)], columns[keep]
            if not chosen:
                break
        residual = target - x[chosen] @ columns
    return x


def _best_fit(left: np.ndarray, size: int) -> list[Pattern]:
    """Longest length first, then always the longest that still fits; empties ``left``."""
    plan = []
    while (present := np.flatnonzero(left)).size:
        lengths, gap = [], size
        while (fits := int(np.searchsorted(present, gap, side="right"))) > 0:
            length = int(present[fits - 1])
            lengths += [length] * min(gap // length, int(left[length]))
            gap = size - sum(lengths)
            present = present[: fits - 1]
        n = min(int(left[v]) // lengths.count(v) for v in set(lengths))
        for v in lengths:
            left[v] -= n
        plan.append((tuple(lengths), n))
    return plan
