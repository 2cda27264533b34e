"""Which tokens of two tokenizers stand for the same bytes.

The tokens of both are intervals on the bytes of a text. Sorted by their start,
with the furthest end so far kept along, they fall into groups: a new one begins
where a start reaches that end, which is where tokens of both tokenizers end
together. Inside a group every token of one is linked with every token of the
other.

How many documents link a pair of ids is counted over the whole corpus, and tells
the usual partners of a token from accidental ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.chunks import ChunkMemory, Described, blocks_of, chunks_of
from fathomkit.llm.storage import saved
from fathomkit.llm.vocabularies import byte_vocabulary, piece_vocabulary

PAIRS_SENT = 2_000_000  # counted pairs that tasks hold at a time, 17 bytes each; more are looked up in several passes
HELD_CHARS = 4_000_000  # of chunks remembered; each keeps its groups as text too
LOOKED_UP = 1000  # documents whose pairs are looked up together
PAIR_BASE = 1 << 24  # a pair of ids is one number: the first id times this, plus the second

ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups", pa.string()),
                     ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A token and of each B token, for tokens that cover the same bytes.

    ``a_sizes`` and ``b_sizes`` are the tokens' lengths in bytes, none of them 0.
    """
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), np.int64)
    new[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group[: len(a_sizes)], group[len(a_sizes):]


def link(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the A and B tokens of every link; groups are numbered from 0 without gaps, in order."""
    b_counts = np.bincount(b_group)
    partners = b_counts[a_group]
    a_place = np.repeat(np.arange(len(a_group)), partners)
    within = np.arange(len(a_place)) - np.repeat(np.cumsum(partners) - partners, partners)
    return a_place, (np.cumsum(b_counts) - b_counts)[a_group[a_place]] + within


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentence-piece one (B), chunk by chunk."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a, self.b = byte_vocabulary(a_path), piece_vocabulary(b_path)
        self._a_names, self._b_names = ([str(i) for i in range(len(v.tokens))] for v in (self.a, self.b))
        self.memory = ChunkMemory(self._describe, HELD_CHARS)

    def _describe(self, chunks: list[str]) -> Described:
        """Per chunk: whether both tokenizers spell it, token, group and link counts; its pairs and groups."""
        (a, n_a, a_spelt), (b, n_b, b_spelt) = self.a.spell(chunks), self.b.spell(chunks)
        spelt = a_spelt & b_spelt
        if not spelt.all():
            a, b = a[np.repeat(spelt, n_a)], b[np.repeat(spelt, n_b)]
            n_a, n_b = n_a * spelt, n_b * spelt
        if not len(a):
            nothing = np.zeros(len(chunks), np.int64)
            return Described(np.stack([spelt, *[nothing] * 4], 1), nothing, a, [""] * len(chunks))
        a_group, b_group = coalesce(self.a.sizes[a], self.b.sizes[b])
        a_place, b_place = link(a_group, b_group)
        chunk_of_a = np.repeat(np.arange(len(chunks)), n_a)
        n_links = np.bincount(chunk_of_a[a_place], minlength=len(chunks))
        first = np.append(True, a_group[1:] != a_group[:-1])
        n_groups = np.bincount(chunk_of_a[first], minlength=len(chunks))
        shown = self._show(a, b, a_group, b_group)
        after = np.cumsum(n_groups)
        texts = [";".join(shown[i:j]) for i, j in zip((after - n_groups).tolist(), after.tolist())]
        numbers = np.stack([spelt, n_a, n_b, n_groups, n_links], 1)
        return Described(numbers, n_links, a[a_place] * PAIR_BASE + b[b_place], texts)

    def _show(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> list[str]:
        """Each group as ``a1,a2|b1``."""
        sides = []
        for ids, group, shown in ((a, a_group, self._a_names), (b, b_group, self._b_names)):
            names, ends = [shown[i] for i in ids.tolist()], np.cumsum(np.bincount(group)).tolist()
            sides.append([names[i] if j - i == 1 else ",".join(names[i:j]) for i, j in zip([0, *ends], ends)])
        return [f"{x}|{y}" for x, y in zip(*sides)]

    def align(self, texts: list[str | None]) -> list[list]:
        """Columns of ``ALIGNED`` but the first, for texts of a bounded total length."""
        chunks = [chunks_of(t) if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in chunks])
        rows = self.memory.rows([c for one in chunks for c in one])
        known = self.memory.known
        # A text with a part that isn't spelt by both has no tokens at all.
        failed = np.bincount(owner, known.numbers[rows, 0] == 0, len(texts)) > 0
        keep = ~failed[owner]
        rows, owner = rows[keep], owner[keep]
        sums = [np.bincount(owner, known.numbers[rows, k], len(texts)).astype(np.int64) for k in range(1, 5)]
        pieces, ends = [known.texts[r] for r in rows.tolist()], np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
        groups = [";".join(pieces[i:j]) for i, j in zip([0, *ends], ends)]
        pairs, place = self.memory.expand(rows)
        linked = np.sort(owner[place] * PAIR_BASE**2 + pairs)
        new = np.flatnonzero(np.diff(linked, prepend=-1))
        doc, pairs = np.divmod(linked[new], PAIR_BASE**2)
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(doc, minlength=len(texts)))), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (pairs, np.diff(new, append=len(linked)))]
        return [*sums, groups, *lists]


aligner = lru_cache(maxsize=1)(Aligner)


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Both tokenizations of every text, aligned: one row of ``ALIGNED`` per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay. ``groups`` reads ``a1,a2|b1;a3|b2`` with ids of A and B; ``pairs``
    are the different linked pairs of ids, each ``a * PAIR_BASE + b``, and
    ``times`` how often each is linked. Texts that are null, empty, or not spelt
    byte by byte by both tokenizers have no tokens.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_align_batches, a_path, b_path), from_arrow_schema(ALIGNED))


def _align_batches(a_path: str, b_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = aligner(a_path, b_path)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in blocks_of(texts):
            ids = batch.column(0).slice(part.start, part.stop - part.start)
            columns = both.align(texts[part])
            yield pa.record_batch([ids, *(c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, list(ALIGNED)[1:]))],
                                  schema=ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents link a pair, and whether no other pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # An A id has at most as many partners as B has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 24)))
    return counts.withColumn("best", F.col("documents") == most)


def with_usual_partners(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, links whose pair is its A id's most common one, and ``count_sum`` over all links.

    ``counts`` is what ``pair_counts`` gives for the whole corpus. Both should be
    stored tables. The counts go to the tasks in parts of bounded size; if there
    are several, the documents are stored between the passes, so that a task holds
    one part at a time.
    """
    parts = -(-counts.count() // PAIRS_SENT) or 1
    done = aligned.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for part in range(parts):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).select("pair", "documents", "best").toArrow()
        pairs = table["pair"].to_numpy()
        order = np.argsort(pairs)
        sent = aligned.sparkSession.sparkContext.broadcast(
            (pairs[order], table["documents"].to_numpy()[order], table["best"].to_numpy()[order]))
        done = done.mapInArrow(partial(_add_partners, sent), done.schema)
        if part < parts - 1:
            done = saved(done, "token-partners")
    return done


def _add_partners(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, documents, best = sent.value
    for batch in (whole.slice(at, LOOKED_UP) for whole in batches for at in range(0, len(whole), LOOKED_UP)):
        lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        pairs = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        here = np.flatnonzero(known[at] == pairs) if len(known) else np.zeros(0, np.int64)
        sums = {"n_best": np.zeros(len(batch), np.int64), "count_sum": np.zeros(len(batch), np.int64)}
        np.add.at(sums["n_best"], owner[here], times[here] * best[at[here]])
        np.add.at(sums["count_sum"], owner[here], times[here] * documents[at[here]])
        columns = [pa.array(batch.column(n).to_numpy() + sums[n]) if n in sums else batch.column(n) for n in batch.schema.names]
        yield pa.record_batch(columns, schema=batch.schema)
