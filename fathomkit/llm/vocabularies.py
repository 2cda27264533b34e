"""Public vocabularies with the bytes that each of their tokens stands for."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

JOINED_CHUNKS = 1000  # encoded in one call

# How byte-level vocabularies part a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s{1000}")

SPACE_MARK = "▁"  # sentence-piece vocabularies write a space like this


def _letter_bytes() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as they are and number the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """``tokens`` holds the bytes of each id; ``encode`` gives the ids of texts that begin with a space."""

    tokens: list[bytes]

    def encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens])

    def spell(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks, how many each has, and whether their bytes are those of the chunk; others have none.

        Chunks are encoded in rows of many, since no token reaches from one into
        the next, and told apart by their bytes. Those that end in white space must
        come last: they are encoded alone, for it could join a space that follows.
        """
        n_joined = sum(not c[-1].isspace() for c in chunks)
        cuts = [*range(0, n_joined, JOINED_CHUNKS), *range(n_joined, len(chunks) + 1)]
        data = [c.encode("utf-8", "replace") for c in chunks]
        spelt = np.ones(len(chunks), bool)
        ids: list[int] = []
        for i, j, found in zip(cuts, cuts[1:], self.encode(["".join(chunks[i:j]) for i, j in zip(cuts, cuts[1:])])):
            if b"".join([self.tokens[t] for t in found]) != b"".join(data[i:j]):
                alone = self.encode(chunks[i:j])
                spelt[i:j] = [b"".join([self.tokens[t] for t in own]) == d for own, d in zip(alone, data[i:j])]
                found = [t for own, good in zip(alone, spelt[i:j]) if good for t in own]
            ids += found
        flat = np.array(ids, np.int64)
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) * spelt)
        tokens_before = np.searchsorted(np.cumsum(self.sizes[flat]), ends, "right")
        return flat, np.diff(tokens_before, prepend=0), spelt


class ByteVocabulary(Vocabulary):
    """A byte-level tokenizer file; special tokens inside texts are plain text.

    The file's vocabulary is run by tiktoken, which gives the same ids several
    times as fast where merged tokens are numbered in the order of their merges.
    Only very long runs of white space, which it can't part, go to the slower library.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, special = spec["model"], {t["content"] for t in spec["added_tokens"]}
        letters = _letter_bytes()
        ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if spec["normalizer"] or [model["vocab"][m] for m in merged] != list(range(len(letters), len(letters) + len(merged))):
            raise ValueError(f"{path}: expected a plain byte-level vocabulary numbered by its merges")
        self._encoding = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._any_text = Tokenizer.from_file(path)
        self._any_text.encode_special_tokens = True
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.tokens[i] = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._any_text.encode(t, add_special_tokens=False).ids if _LONG_SPACE.search(t) else self._encoding.encode_ordinary(t)
                for t in texts]


class PieceVocabulary(Vocabulary):
    """A sentence-piece model, which itself puts a space before each text."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        self.is_byte = [self._model.is_byte(i) for i in range(size)]
        names = [self._model.id_to_piece(i) for i in range(size)]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", n) for n in names):
            raise ValueError(f"{path}: some pieces go on after a space, so texts can't be cut there")
        self.tokens = [bytes([int(n[3:5], 16)]) if b else n.replace(SPACE_MARK, " ").encode() for n, b in zip(names, self.is_byte)]
        self._last_space = self._model.encode("a ")[len(self._model.encode("a")):]

    def encode(self, texts: list[str]) -> list[list[int]]:
        ids = self._model.encode([t[1:] for t in texts], num_threads=1) if texts else []
        return [self._last_space if t == " " else i for t, i in zip(texts, ids)]


byte_vocabulary = functools.lru_cache(maxsize=2)(ByteVocabulary)
piece_vocabulary = functools.lru_cache(maxsize=2)(PieceVocabulary)
