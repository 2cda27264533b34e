"""Texts cut where no tokenizer looks across, so that repeated parts are judged once.

Byte-level and sentence-piece vocabularies never form a token that goes on after
a space that follows another character. A text is therefore the sequence of its
chunks, each a space with what follows it, and whatever a tokenizer says about a
chunk holds wherever the chunk occurs. Corpora repeat their chunks a lot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_CHARS = 1_000_000  # texts looked at together; a longer text is a block of its own
BLOCK_TEXTS = 8192
HELD_CHARS = 8_000_000  # of chunks remembered, and as many values; beyond that a worker starts anew

# A run of white space stays together, since tokenizers treat its last space as part of the next word.
_CHUNK = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")


def chunks_of(text: str) -> list[str]:
    """The chunks of a text with a space before it; together they are that text."""
    return _CHUNK.findall(f" {text}")


@dataclass
class Described:
    """What is known of some chunks: fixed numbers, a list of values of any length, and a text for each."""

    numbers: np.ndarray  # (chunks, k)
    sizes: np.ndarray  # how many of ``values`` belong to each chunk
    values: np.ndarray
    texts: list[str]


class ChunkMemory:
    """Remembers what ``describe`` says about chunks, within bounded memory.

    ``describe`` gets those that end in white space last.
    """

    def __init__(self, describe: Callable[[list[str]], Described], held_chars: int = HELD_CHARS) -> None:
        self._describe, self._held_chars = describe, held_chars
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._chars = 0
        self.known: Described | None = None
        self.starts = np.zeros(0, np.int64)

    def rows(self, chunks: list[str]) -> np.ndarray:
        """The row of each chunk in ``known``, valid until the next call."""
        if self._chars > self._held_chars or (self.known and len(self.known.values) > self._held_chars):
            self._forget()
        fresh = [c for c in set(chunks) if c not in self._rows]
        fresh.sort(key=lambda c: c[-1].isspace())
        if fresh or self.known is None:
            new, old = self._describe(fresh), self.known
            self._rows.update(zip(fresh, range(len(self._rows), len(self._rows) + len(fresh))))
            self._chars += sum(map(len, fresh))
            self.known = new if old is None else Described(
                np.concatenate([old.numbers, new.numbers]), np.concatenate([old.sizes, new.sizes]),
                np.concatenate([old.values, new.values]), old.texts + new.texts)
            self.starts = np.cumsum(self.known.sizes) - self.known.sizes
        return np.fromiter(map(self._rows.__getitem__, chunks), np.int64, len(chunks))

    def expand(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values of the given rows in order, and for each value its place in ``rows``."""
        sizes = self.known.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.known.values[self.starts[rows][owner] + within], owner


def blocks_of(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Consecutive texts in blocks of bounded number and length."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        if (held and held + len(text or "") > chars) or k - first == BLOCK_TEXTS:
            yield slice(first, k)
            first, held = k, 0
        held += len(text or "")
    if first < len(texts):
        yield slice(first, len(texts))
