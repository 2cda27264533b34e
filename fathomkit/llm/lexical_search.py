"""Ranked lexical search of many queries at once, each shared part computed once.

Queries repeat one another's terms: names, set phrases, whole sentences. Before
the documents are read, pairs of terms that several queries hold are merged into
nodes, then pairs of those, until nothing is shared any more. Documents are scored
in blocks: a node is an accumulator with one number per document, made once by
adding two others, and a query is the sum of the few nodes left in it.

A term's weight falls with the number of documents that hold it, and what a
document gains from it levels off with repetition and falls with its length. All
scores are integers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.decontamination import words_of
from fathomkit.llm.rows import read_rows, write_batches
from fathomkit.llm.storage import saved

QUERY_TERMS = 500_000  # different terms of the queries answered in one pass; more queries take more passes
CELLS = 4_000_000  # accumulator entries held at a time
SALTS = 64  # parts in which each query's candidates are first ranked

POSTINGS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
FOUND = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


@dataclass
class SharedPlan:
    """How to add up terms for many queries.

    Accumulators are numbered: first the terms, then the ``repeats`` (a term, and
    how many more times a query holds it), then the nodes of each level, which add
    two earlier ones. Query ``k`` is the sum of ``parts[starts[k]:starts[k + 1]]``.
    """

    n_terms: int
    repeats: np.ndarray  # (r, 2)
    levels: list[np.ndarray]  # each (n, 2)
    parts: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.n_terms + len(self.repeats) + sum(map(len, self.levels))

    def add_up(self, gains: np.ndarray) -> np.ndarray:
        """Scores (queries, documents) from what each term gives each document."""
        held = np.empty((self.size, gains.shape[1]), np.int64)
        held[: self.n_terms] = gains
        at = self.n_terms + len(self.repeats)
        held[self.n_terms : at] = gains[self.repeats[:, 0]] * self.repeats[:, 1:]
        for level in self.levels:
            np.add(held[level[:, 0]], held[level[:, 1]], out=held[at : at + len(level)])
            at += len(level)
        return np.add.reduceat(held[self.parts], self.starts[:-1], axis=0)


def share_terms(queries: list[Counter], n_terms: int) -> SharedPlan:
    """The plan for queries given as term numbers with their repetitions; none may be empty."""
    repeats = sorted({(t, n - 1) for q in queries for t, n in q.items() if n > 1})
    place = {r: n_terms + k for k, r in enumerate(repeats)}
    parts = [[*q, *(place[t, n - 1] for t, n in q.items() if n > 1)] for q in queries]
    levels, size = [], n_terms + len(repeats)
    while True:
        users: dict[int, list[int]] = {}
        for k, nodes in enumerate(parts):
            for node in nodes:
                users.setdefault(node, []).append(k)
        # Nodes of the same queries come next to one another, the most used ones first.
        order = {node: (-len(by), hash(tuple(by)), node) for node, by in users.items()}
        for nodes in parts:
            nodes.sort(key=order.__getitem__)
        times = Counter(pair for nodes in parts for pair in zip(nodes, nodes[1:]))
        made: dict[tuple[int, int], int] = {}
        for nodes in parts:
            merged, k = [], 0
            while k < len(nodes):
                pair = tuple(nodes[k : k + 2])
                if times[pair] > 1:
                    merged.append(made.setdefault(pair, size + len(made)))
                    k += 2
                else:
                    merged.append(nodes[k])
                    k += 1
            nodes[:] = merged
        if not made:
            break
        levels.append(np.array(list(made)))
        size += len(made)
    flat = [node for nodes in parts for node in nodes]
    return SharedPlan(n_terms, np.array(repeats, np.int64).reshape(-1, 2), levels, np.array(flat, np.int64),
                      np.cumsum([0, *map(len, parts)]))


def search_documents(docs: DataFrame, queries: DataFrame, top: int, query_id: str = "item_id") -> DataFrame:
    """The ``top`` best documents of every query: ``query_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` a column ``query_id`` and
    ``text``; other columns are ignored. Terms are runs of digits, letters and
    non-ASCII characters, A-Z in lower case. Only scores above 0 count, and equal
    ones rank by ascending ``doc_id``. Each row of ``queries`` is ranked on its own,
    also if ids repeat; one without terms finds nothing. Documents without an id
    enter the statistics, but are never found.
    """
    blocks = [_search(docs, block, top, queries.schema[query_id]) for block in _query_blocks(queries.select(query_id, "text"))]
    if not blocks:
        return _search(docs.limit(0), [(None, [b"-"])], top, queries.schema[query_id])
    return reduce(DataFrame.unionByName, blocks)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Ids and terms of the queries in blocks of bounded size, fetched one after the other."""
    block, size = [], 0
    for query_id, text in queries.toLocalIterator():
        words = words_of(text)
        if words:
            block.append((query_id, words))
            size += len(set(words))
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(docs: DataFrame, queries: list[tuple], top: int, id_field) -> DataFrame:
    spark = docs.sparkSession
    numbers = {w: k for k, w in enumerate(dict.fromkeys(w for _, words in queries for w in words))}
    sent = spark.sparkContext.broadcast(numbers)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    postings = saved(rows.mapInArrow(partial(_count_terms, sent), from_arrow_schema(POSTINGS)), "postings")
    n_docs, n_all = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    # One row per term of the queries, whose number is bounded.
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders])
    plan = share_terms([Counter(numbers[w] for w in words) for _, words in queries], len(numbers))
    scorer = spark.sparkContext.broadcast((plan, weights, n_docs, n_all, top))
    found = postings.where("doc_id IS NOT NULL").mapInArrow(partial(_best_of_task, scorer), from_arrow_schema(FOUND))
    # Every task reports its best, so with very many tasks a query's candidates are ranked in parts first.
    best = Window.orderBy(F.desc("score"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    found = found.withColumn("part", part).withColumn("rank", F.row_number().over(best.partitionBy("query", "part"))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(best.partitionBy("query"))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, query_id) for k, (query_id, _) in enumerate(queries)],
                                  f"query long, {id_field.name} {id_field.dataType.simpleString()}")
    return found.join(names, "query").select(id_field.name, "rank", "doc_id", "score")


def _count_terms(numbers, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and query terms of every document that has a term at all."""
    known = numbers.value

    def rows() -> Iterator[tuple]:
        for doc_id, text in read_rows(batches):
            words = words_of(text)
            if words:
                times = Counter(words)
                here = times.keys() & known.keys()
                yield doc_id, len(words), [known[w] for w in here], [times[w] for w in here]

    yield from write_batches(rows(), POSTINGS)


def _best_of_task(scorer, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plan, weights, n_docs, n_all, top = scorer.value
    best = Best(len(plan.starts) - 1, top)
    step = max(1, CELLS // plan.size)
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            lists = part.column("terms")
            doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
            terms, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * part.column("n_terms").to_numpy() * n_docs // n_all
            gains = np.zeros((plan.n_terms, len(part)), np.int64)
            gains[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
            best.add(part.column("doc_id").to_numpy(), plan.add_up(gains))
    yield pa.record_batch([pa.array(c) for c in (best.query, best.doc, best.score)], schema=FOUND)


class Best:
    """The best documents of each query so far: highest scores above 0, then smallest ids."""

    def __init__(self, n_queries: int, top: int) -> None:
        self.top = top
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(n_queries, np.int64)  # what a new document must reach

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.least[:, None])
        query = np.concatenate([self.query, query])
        doc = np.concatenate([self.doc, docs[column]])
        score = np.concatenate([self.score, scores[query[len(self.query):], column]])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.top - 1
        self.least[query[last]] = score[last]
        keep = rank < self.top
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]
