"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie. Where the text leaves the trie, a failure link leads to
the state reached after cutting off the longest pieces, and the number of pieces
cut off on the way is stored with the link. Each byte is read once, so the count
takes linear time whatever the vocabulary. The last byte of a word is a symbol of its own, so
pieces that end a word are matched there and nowhere else.
"""

from __future__ import annotations

import json
import re
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+|\d|[^\w\s]+|_+")  # letters, single digits, or symbols
CACHE_WORDS = 300_000
LONG_WORD = 64
LAST = 256  # added to the last byte of a word


def _ending(data: bytes) -> list[int]:
    return [*data[:-1], *(b + LAST for b in data[-1:])]


class PieceCounter:
    """Counts the pieces of words under a vocabulary of byte strings.

    ``last`` are the pieces that end a word, and ``pieces`` those before them;
    without ``last`` every piece may stand anywhere. A word that the vocabulary
    can't spell is one unknown piece.
    """

    def __init__(self, pieces: set[bytes], last: set[bytes] | None = None) -> None:
        self.next: list[dict[int, int]] = [{}]
        ends = {}
        for piece in [*pieces, *map(_ending, pieces if last is None else last)]:
            state = 0
            for byte in piece:
                if byte not in self.next[state]:
                    self.next[state][byte] = len(self.next)
                    self.next.append({})
                state = self.next[state][byte]
            ends[state] = True
        # fail[s]: state after cutting pieces off what s stands for, -1 if none fits; cut[s]: how many.
        self.fail, self.cut = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for byte, to in self.next[state].items():
                queue.append(to)
                if to in ends:
                    self.fail[to], self.cut[to] = 0, 1
                    continue
                at, n = self.fail[state], self.cut[state]
                while at >= 0 and byte not in self.next[at]:
                    n += self.cut[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[to], self.cut[to] = self.next[at][byte], n
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        state, n = 0, 0
        for byte in _ending(word.encode("utf-8", "replace")):
            while byte not in self.next[state]:
                n += self.cut[state]
                state = self.fail[state]
                if state < 0 or (state == 0 and byte not in self.next[0]):
                    return 1
            state = self.next[state][byte]
        while state > 0:
            n += self.cut[state]
            state = self.fail[state]
        return n if state == 0 else 1

    def text(self, text: str | None) -> tuple[int, int]:
        """Number of words and of pieces of the lower-cased text."""
        words, known, n = WORDS.findall((text or "").lower()), self.known, 0
        for word in words:
            pieces = known.get(word)
            if pieces is None:
                pieces = self.word(word)
                if len(word) <= LONG_WORD:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[word] = pieces
            n += pieces
        return len(words), n


def byte_level_pieces(tokenizer_path: str, end_mark: str = "</w>", last: bool = False) -> set[bytes]:
    """The vocabulary of a byte-level tokenizer file as byte strings: pieces that end a word if ``last``, else the others."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = (t.removesuffix(end_mark) for t in spec["model"]["vocab"] if t not in special and t.endswith(end_mark) == last)
    return {bytes(byte[c] for c in name) for name in names if name}


def with_piece_counts(docs: DataFrame, pieces: set[bytes], into: str = "piece_counts", last: set[bytes] | None = None) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words`` and ``n_pieces`` of ``text``.

    ``pieces`` and ``last`` are those of ``PieceCounter``.

    All other columns stay; a column already called ``into`` is replaced. Null
    and blank texts count 0.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces, last))
    return docs.withColumn(into, F.udf(lambda text: counter.value.text(text), "n_words long, n_pieces long")("text"))
