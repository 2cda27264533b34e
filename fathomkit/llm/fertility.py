"""Quality rules: counts that any good text passes, and how well public vocabularies fit it.

Tokenizers are made from ordinary text. Text unlike that needs more tokens for
its characters, falls back to single bytes, or repeats few tokens over and over.
For each language the usual range of these measures is taken from all documents
that pass the counts; a document far outside one of the ranges is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.chunks import ChunkMemory, Described, blocks_of, chunks_of
from fathomkit.llm.vocabularies import byte_vocabulary, piece_vocabulary

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # words in three-word windows that occur more than once
ENTROPY_TOKENS = 256  # entropy is taken over stretches of so many tokens, so long texts compare with short ones
FENCE = 3.0  # a band reaches this many interquartile ranges beyond the quartiles
MIN_DOCUMENTS = 30  # a language with fewer documents has no bands, and none of its texts is rejected by them

MEASURES = ["chars_per_token", "chars_per_piece", "byte_share", "token_entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURED = pa.schema([("doc_id", pa.int64()), ("language", pa.string()), *((c, pa.int64()) for c in COUNTS),
                      ("n_tokens", pa.int64()), *((m, pa.float64()) for m in MEASURES)])

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a text, whose words stand between ASCII white space."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    chars = len(text or "") - (len(data) - len(data.translate(None, _SPACES)))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


class Fertility:
    """Measures texts with a byte-level vocabulary and one of sentence pieces with byte fallback."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self._tokens, self._pieces = byte_vocabulary(byte_path), piece_vocabulary(piece_path)
        self._is_byte = np.array(self._pieces.is_byte)
        self.memory = ChunkMemory(self._describe)

    def _describe(self, chunks: list[str]) -> Described:
        _, n_tokens, _ = self._tokens.spell(chunks)
        ids, n_pieces, _ = self._pieces.spell(chunks)
        return Described(n_tokens[:, None], n_pieces, ids, [])

    def measure(self, texts: list[str | None]) -> list[np.ndarray]:
        """``n_tokens`` and the ``MEASURES`` of each text; 0 where there are no tokens."""
        n = len(texts)
        chunks = [chunks_of(t) if t else [] for t in texts]
        owner = np.repeat(np.arange(n), [len(c) for c in chunks])
        rows = self.memory.rows([c for one in chunks for c in one])
        n_tokens = np.bincount(owner, self.memory.known.numbers[rows, 0], n).astype(np.int64)
        ids, place = self.memory.expand(rows)
        doc = owner[place]
        n_pieces = np.bincount(doc, minlength=n)
        length = np.array([len(t or "") for t in texts], float)
        return [n_tokens, length / np.maximum(n_tokens, 1), length / np.maximum(n_pieces, 1),
                np.bincount(doc, self._is_byte[ids], n) / np.maximum(n_pieces, 1), self._entropy(ids, doc, n_pieces)]

    def _entropy(self, ids: np.ndarray, doc: np.ndarray, n_pieces: np.ndarray) -> np.ndarray:
        """Mean token entropy of a text's stretches, as a share of the most they could have."""
        within = np.arange(len(ids)) - (np.cumsum(n_pieces) - n_pieces)[doc]
        stretch = np.cumsum(within % ENTROPY_TOKENS == 0) - 1
        sizes = np.bincount(stretch) if len(ids) else np.zeros(0, np.int64)
        seen = np.sort(stretch * len(self._is_byte) + ids)
        new = np.flatnonzero(np.diff(seen, prepend=-1))
        times, at = np.diff(new, append=len(seen)), seen[new] // len(self._is_byte)
        share = times / sizes[at]
        bits = np.bincount(at, -share * np.log2(share), len(sizes))
        most = np.log2(np.maximum(sizes, 2))
        first = doc[within % ENTROPY_TOKENS == 0]
        total = np.bincount(first, most * sizes, len(n_pieces))
        return np.bincount(first, bits * sizes, len(n_pieces)) / np.where(total > 0, total, 1)


fertility = lru_cache(maxsize=1)(Fertility)


def measure_documents(docs: DataFrame, byte_path: str, piece_path: str, language: Column | None = None) -> DataFrame:
    """One row of ``MEASURED`` per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay. ``language`` says which documents are compared with one another;
    without it all are. Null and empty texts have zeros.
    """
    rows = docs.select(F.col("doc_id").cast("long"), (F.lit(None) if language is None else language).cast("string").alias("language"),
                       F.col("text").cast("string"))
    return rows.mapInArrow(partial(_measure_batches, byte_path, piece_path), from_arrow_schema(MEASURED))


def _measure_batches(byte_path: str, piece_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabularies = fertility(byte_path, piece_path)
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for part in blocks_of(texts):
            names = [batch.column(k).slice(part.start, part.stop - part.start) for k in (0, 1)]
            counts = zip(*map(count_text, texts[part]))
            columns = [*names, *counts, *vocabularies.measure(texts[part])]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, MEASURED)], schema=MEASURED)


def fails_counts() -> Column:
    """Too few words, or too many in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per language the quartiles of each measure over all documents that pass the counts, and their median length."""
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(f"usual_{m}") for m in MEASURES]
    return (measured.where(~fails_counts()).groupBy(F.col("language").alias("of_language"))
            .agg(*quartiles, F.percentile_approx("n_tokens", 0.5).alias("usual_tokens"), F.count("*").alias("n_usual"))
            .where(F.col("n_usual") >= MIN_DOCUMENTS))


def judge_documents(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (the counts) and ``kept`` (neither they nor a band reject it).

    ``measured`` should be a stored table, for it is read twice. Short texts vary
    more by chance, so bands widen with the square root of how much shorter than
    usual a text is.
    """
    ranges = usual_ranges(measured)
    slack = FENCE * F.greatest(F.lit(1.0), F.sqrt(F.col("usual_tokens") / F.greatest("n_tokens", F.lit(1))))
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"usual_{m}")[0], F.col(f"usual_{m}")[1]
        inside = inside & F.col(m).between(low - slack * (high - low), high + slack * (high - low))
    joined = measured.join(ranges, F.col("language").eqNullSafe(F.col("of_language")), "left")
    return joined.select(*measured.columns, fails_counts().alias("base_failed"),
                         (~fails_counts() & F.coalesce(inside, F.lit(True))).alias("kept"))
