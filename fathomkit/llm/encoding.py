"""Token ids of whole texts, fast enough for repetitive corpora.

A tokenizer that drops white space and lower-cases never forms a token across
a space, so the ids of a text are the ids of its space-separated chunks, one
after the other. Chunks repeat a lot, and differ from one another mostly in
capitals and punctuation, so each worker remembers the ids of the chunks and of
the words in them, and the tokenizer's own model only sees new words.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import regex

ID_BYTES = 4  # ids are unsigned 32-bit little-endian integers everywhere
CACHE_ENTRIES = 500_000  # chunks, and words, remembered per worker; beyond that each starts anew
LONG_CHUNK = 64  # longer chunks are encoded but not remembered, which bounds the cache in bytes

# Characters that NFC leaves alone, that lower-case one by one, and that hold no white space:
# printable ASCII and the Latin letters without the dotted capital I.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ňŊ-ž]+")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write bytes without a printable character as letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


class _Remembered(dict):
    """Ids by text. Those of a new text are worked out when it is looked up, so a lookup is all that a known one costs."""

    def __init__(self, work_out: Callable[[str], bytes], entries: int) -> None:
        super().__init__()
        self._work_out, self._entries = work_out, entries

    def __missing__(self, text: str) -> bytes:
        ids = self._work_out(text)
        if len(text) <= LONG_CHUNK:
            if len(self) >= self._entries:
                self.clear()
            self[text] = ids
        return ids


class TextEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer file.

    ``encode`` returns the ids, without special tokens around them, as
    little-endian unsigned 32-bit bytes; a null or blank text has none.
    """

    def __init__(self, tokenizer_path: str, remember: int = CACHE_ENTRIES) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        spec = json.loads(self._tokenizer.to_str())
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{tokenizer_path}: expected a tokenizer that drops white space and lower-cases")
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("|".join(special) or "(?!)")
        self._letters = _byte_letters()
        self._id_bytes = [i.to_bytes(ID_BYTES, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._chunks = _Remembered(self._chunk, remember)
        self._words = _Remembered(self._word, remember)

    def _word(self, word: str) -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(shown)])

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk; the whole tokenizer handles what is not plain Latin text."""
        if not chunk:
            return b""
        if not _PLAIN.fullmatch(chunk) or self._special.search(chunk):
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            return b"".join([self._id_bytes[i] for i in ids])
        low = chunk.lower()
        if low.isalpha():
            return self._words[low]
        return b"".join([self._words[w] for w in self._split.findall(low)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(tokenizer_path)
