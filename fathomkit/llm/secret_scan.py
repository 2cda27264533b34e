"""Finding credentials in documents, including those whose parts stand apart.

Strong kinds are reported wherever they occur:

* ``assign``: a value assigned to a name such as ``password`` or ``api_key``;
* ``access``: access key ids that start with ``AKIA``;
* ``hex``: long runs of lower-case hexadecimal digits.

Weak candidates mean little alone: a login or client id, a random-looking
string, a service address. A credential needs several of them, so each candidate
reaches over its section, however long, and it is only reported when the reach of
complementary parts covers it. Sections begin at headings, such as ``[name]``,
``# name`` or a ruled line; a text without any is one section:

* ``weak_secret`` needs an identifier or an address; inside an address, as in
  signed links, it needs an identifier;
* ``identifier`` needs a secret;
* ``endpoint`` needs a secret and an identifier.

Strong findings take part as identifiers (``access``) and secrets (``assign``,
``hex``).
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "identifier", "weak_secret", "endpoint")
MOST_WORDS = 0.7  # of a random-looking value; paths and compound names consist of words

SPANS = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name|_?id)?|login|account(?:_?id)?|client_?id|app_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
    re.I | re.A)
_WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
# In addresses a slash parts random values, except in parameters, where base64 may also be escaped.
_LINK_SECRET = re.compile(
    r"(?:(?<==)(?:[A-Za-z0-9+/_-]|%2[BFbf]){20,}|(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,})(?:=|%3[Dd]){0,2}(?![A-Za-z0-9+=_-])")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", re.A)
_HEADING = re.compile(r"^[ \t]*(?:\[[^\[\]\n]+\]|#{1,6} [^\n]*|[-=*_]{3,})[ \t]*\r?$", re.M)
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[a-z])")
_WORD = re.compile(r"[A-Z]?[a-z]{3,}|src|lib|bin")
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)


def find_secrets(text: str | None) -> list[Span]:
    """All spans ``(kind, start, end)`` by start, then kind; code points, end exclusive."""
    if not text:
        return []
    strong = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strong += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    strong += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    spans = strong + _linked(text, strong)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def looks_random(value: str) -> bool:
    """Letters and digits that aren't mostly words; plain unique ids identify things, but open nothing."""
    if not _MIXED.match(value) or _UUID.fullmatch(value):
        return False
    return sum(len(m[0]) for m in _WORD.finditer(value)) < MOST_WORDS * sum(map(str.isalnum, value))


def _linked(text: str, strong: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts are near."""
    taken = Cover([(a, b) for _, a, b in strong])
    weak = [("weak_secret", m.start(), m.end()) for m in _WEAK_SECRET.finditer(text) if looks_random(m[0])]
    ids = [("identifier", m.start(), m.end()) for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    places = [("endpoint", m.start(), m.end()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
    if not (weak or ids or places):
        return []
    inside = Cover([(a, b) for _, a, b in places])
    weak = [s for s in weak if not taken.meets(s[1], s[2]) and not inside.meets(s[1], s[2])]
    in_links = [("weak_secret", m.start(), m.end()) for _, a, b in places for m in _LINK_SECRET.finditer(text, a, b)
                if looks_random(m[0]) and not taken.meets(m.start(), m.end())]
    ids = [s for s in ids if not taken.meets(s[1], s[2])]
    breaks = [0, *(m.start() for m in _HEADING.finditer(text) if m.start()), len(text) + 1]

    def reach(parts: list[Span]) -> Cover:
        """The sections that hold the parts."""
        held = {bisect_left(breaks, a + 1) for _, a, _ in parts}
        return Cover([(breaks[k - 1], breaks[k]) for k in held])

    by_secret = reach(weak + in_links + [s for s in strong if s[0] != "access"])
    by_id = reach(ids + [s for s in strong if s[0] == "access"])
    by_place = reach(places)
    return ([s for s in weak if by_id.meets(s[1], s[2]) or by_place.meets(s[1], s[2])]
            + [s for s in in_links if by_id.meets(s[1], s[2])]  # no address vouches for what an address holds
            + [s for s in ids if by_secret.meets(s[1], s[2])]
            + [s for s in places if by_secret.meets(s[1], s[2]) and by_id.meets(s[1], s[2])])


class Cover:
    """Merged intervals, for joining spans with whatever they overlap."""

    def __init__(self, intervals: list[tuple[int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(intervals):
            if self.ends and a <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def meets(self, start: int, end: int) -> bool:
        k = bisect_left(self.starts, end)
        return k > 0 and self.ends[k - 1] > start


def redact(text: str | None, spans: list[Span] | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def with_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of the spans found in ``text``.

    All other columns stay; a column already called ``into`` is replaced. Null
    and empty texts have an empty array.
    """
    return docs.withColumn(into, F.udf(lambda text: find_secrets(text), SPANS)("text"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind; no row or column is dropped.

    Texts are searched whole; null and empty ones stay as they are.
    """
    return docs.withColumn("text", F.udf(lambda text: redact(text, find_secrets(text)))("text"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
