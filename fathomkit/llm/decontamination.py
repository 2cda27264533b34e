"""Finding benchmark passages in documents.

Texts are compared as lower-case words. Every run of ten words of a benchmark
item is a test window; an item with fewer words is one window itself. Documents
are scanned with the Wu-Manber method on words: a table of word pairs tells how
far the scan may jump because no window can end sooner, a pair that ends some
window selects the windows to try by their last and first words, and a direct
comparison confirms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathomkit.session import computed_once

WINDOW_WORDS = 10
TABLE_WORDS = 1_000_000  # benchmark words per scan table; a larger benchmark is scanned in several passes

MATCHES = "n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>"

# Digits, a-z and all non-ASCII bytes are word bytes, A-Z counts as a-z, anything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowTable:
    """Wu-Manber tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length, self.windows = length, windows
        self.block = block = min(2, length)
        self.jump = length - block + 1  # no window holds the block at all
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.starts: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = defaultdict(set)
        for window in windows:
            for end in range(block, length + 1):
                pair = window[end - block : end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)
            self.starts[window[-block:]].add(window[:block])

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every window that occurs in ``words``."""
        length, block, far, shift = self.length, self.block, self.jump, self.shift.get
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            jump = shift(last, far)
            if jump:
                end += jump
                continue
            first = end - length
            if tuple(words[first : first + block]) in self.starts[last]:
                items = self.windows.get(tuple(words[first:end]))
                if items:
                    yield first, items
            end += 1


def window_tables(items: list[tuple[str, str | None]]) -> list[WindowTable]:
    """Tables for the windows of benchmark ``(item_id, text)`` rows, one per window length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(WINDOW_WORDS, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[at : at + length])].add(item_id)
    return [WindowTable(length, dict(windows)) for length, windows in sorted(by_length.items())]


def scan(text: str | None, tables: list[WindowTable], hits: list[tuple[int, int]] = (),
         item_ids: list[str] = ()) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged word ranges inside any window, and the items found, added to earlier ones."""
    words = words_of(text)
    ranges, items = [tuple(h) for h in hits], set(item_ids)
    for table in tables:
        for first, found in table.find(words):
            items |= found
            if ranges and ranges[-1][0] <= first <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], first + table.length))
            else:
                ranges.append((first, first + table.length))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return len(words), merged, sorted(items)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's rows in blocks of bounded size, fetched one after the other."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if item_id is not None and text:
            block.append((item_id, text))
            size += text.count(" ") + 1
        if size >= TABLE_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, into: str = "benchmark_matches") -> DataFrame:
    """``docs`` with a struct column ``into``: word count, word ranges found, and item ids.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``. All
    other columns stay; a column already called ``into`` is replaced. A null or
    wordless text has no matches, and so has any text when the benchmark is
    empty. Items without an id or without words are ignored.
    """
    spark = docs.sparkSession
    found = docs.withColumn(into, _scanner(spark.sparkContext.broadcast([]))("text", F.lit(None), F.lit(None)))
    for k, block in enumerate(_benchmark_blocks(benchmark)):
        scanner = _scanner(spark.sparkContext.broadcast(window_tables(block)))
        if k == 0:
            found = docs.withColumn(into, scanner("text", F.lit(None), F.lit(None)))
        else:  # the earlier passes are stored, so that a worker holds one table at a time
            found = computed_once(found).withColumn(into, scanner("text", f"{into}.hits", f"{into}.item_ids"))
    return found


def _scanner(tables):
    return F.udf(lambda text, hits, item_ids: scan(text, tables.value, hits or (), item_ids or ()), MATCHES)


def hit_words(matches: str) -> Column:
    """Number of words inside the matched ranges of a struct column."""
    return F.aggregate(f"{matches}.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
