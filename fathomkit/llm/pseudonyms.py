"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

Every value is a number in the set of all values of its format, and a Feistel
network permutes that set under a secret key: a card number becomes another valid
card number, a date another date. Equal values get equal pseudonyms in every
document, however they are punctuated, so records stay linked; whoever holds the
key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.A)
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", re.A)
_DATE = re.compile(r"(?<!\d)(?<!\d[./-])(?:(\d{4})([./-])(\d\d?)\2(\d\d?)|(\d\d?)([./-])(\d\d?)\6(\d{4}))(?!\d|[./-]\d)", re.A)
_SOCIAL = re.compile(r"(?<![\w-])\d{3}([ -])\d\d\1\d{4}(?![\w-])", re.A)
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A)
_PHONE = re.compile(r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)", re.A)
# Without a country code, grouping tells phone numbers from others: (555) 010-7788, 555-010-7788, 020 7946 0958, 030/1234567.
_NATIONAL_PHONE = re.compile(
    r"(?=[(\d])(?<![\w+])(?<!\d[.,/-])(?:(?:[18][ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d\d[ .-]?\d\d"
    r"|(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}"
    r"|(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ ./-])\d{2,8}(?:([ .-])\d{2,8}(?:\2\d{2,8})*)?)(?!\w|[.,-]\d)", re.A)
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")  # calling codes; none begins another
_CARD = re.compile(r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])", re.A)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, another one for every ``kind``."""
    half = isqrt(max(size - 1, 0)) + 1

    def mix(step: int, part: int) -> int:
        text = f"{kind}:{size}:{step}:{part}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=key).digest(), "big") % half

    while True:  # the network permutes a square at least as large; values beyond the set go on until back inside
        left, right = divmod(value, half)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = ((right - mix(step, left)) % half, left) if back else (right, (left + mix(step, right)) % half)
        value = left * half + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that completes a payment card number (Luhn)."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def account_check(country: str, body: str) -> str:
    """The two digits that complete a bank account number (IBAN)."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{body}{country}00')) % 97:02d}"


def social_number(value: int) -> bool:
    """Whether nine digits can be a social security number: no part is all zeros, and some areas are never given out."""
    area = value // 1_000_000
    return 0 < area < 900 and area != 666 and value // 10_000 % 100 > 0 and value % 10_000 > 0


class Pseudonyms:
    """Replaces what it recognises in a text; ``back`` undoes it with the same key."""

    def __init__(self, key: bytes, back: bool = False) -> None:
        self.key, self.back = hashlib.blake2b(key).digest(), back

    def _permute(self, value: int, size: int, kind: str) -> int:
        return permute(value, size, self.key, kind, self.back)

    def characters(self, text: str, kind: str) -> str:
        """Digits and letters permuted as one number; each place keeps its class, the rest stays."""
        first = {c: ("0", 10) if c.isdigit() else ("a", 26) if c.islower() else ("A", 26) for c in text if c.isascii() and c.isalnum()}
        places = [first[c] for c in text if c in first]
        value, size = 0, 1
        for c in text:
            if c in first:
                value, size = value * first[c][1] + ord(c) - ord(first[c][0]), size * first[c][1]
        value, new = self._permute(value, size, f"{kind}:{''.join(p[0] for p in places)}"), []
        for start, radix in reversed(places):
            value, digit = divmod(value, radix)
            new.append(chr(ord(start) + digit))
        return "".join(new.pop() if c in first else c for c in text)

    def email(self, m: re.Match) -> str:
        name, _, host = m[0].partition("@")
        labels, _, top = host.rpartition(".")  # the host may be a person's own
        return f"{self.characters(name, 'email')}@{self.characters(labels.lower(), 'host')}.{top}"

    def address(self, m: re.Match) -> str | None:
        parts = [int(p) for p in m[0].split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self._permute(int.from_bytes(parts, "big"), 1 << 32, "address").to_bytes(4, "big")))

    def date(self, m: re.Match) -> str | None:
        """A date in the same order and with as many digits in each part."""
        year, month, day = (m[1], m[3], m[4]) if m[1] else (m[8], m[7], m[5])
        month_first = not m[1] and int(month) > 12
        if month_first:
            month, day = day, month
        try:
            at = (old := date(int(year), int(month), int(day))).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= at <= LAST_DAY - FIRST_DAY:
            return None
        # The order can be told and short parts stay short because dates of a kind change among themselves.
        kind = lambda d: (d.day > 12, d.day < 10, d.month < 10)
        while True:
            at = self._permute(at, LAST_DAY - FIRST_DAY + 1, "date")
            new = date.fromordinal(FIRST_DAY + at)
            if kind(new) == kind(old):
                break
        month, day = f"{new.month:0{len(month)}d}", f"{new.day:0{len(day)}d}"
        parts = (f"{new.year}", month, day) if m[1] else (month, day, f"{new.year}") if month_first else (day, month, f"{new.year}")
        return (m[2] or m[6]).join(parts)

    def social(self, m: re.Match) -> str | None:
        value = int(re.sub(r"\D", "", m[0]))
        if not social_number(value):
            return None
        while not social_number(value := self._permute(value, 10**9, "social")):
            pass
        digits = iter(f"{value:09d}")
        return "".join(next(digits) if c.isdigit() else c for c in m[0])

    def account(self, m: re.Match) -> str | None:
        """Bank account numbers with valid check digits; country and spaces stay, the new one is valid too."""
        plain = m[0].replace(" ", "")
        country, check, body = plain[:2], plain[2:4], plain[4:]
        if account_check(country, body) != check:
            return None
        body = self.characters(body, f"account {country}")
        new = iter(country + account_check(country, body) + body)
        return "".join(c if c == " " else next(new) for c in m[0])

    def phone(self, m: re.Match) -> str | None:
        digits = re.sub(r"\D", "", m[0])
        return self._subscriber(m[0], digits, len(_COUNTRY.match(digits)[0])) if len(digits) >= 8 else None

    def national_phone(self, m: re.Match) -> str | None:
        digits = re.sub(r"\D", "", m[0])
        return self._subscriber(m[0], digits, int(len(digits) == 11 and digits[0] != "0")) if 9 <= len(digits) <= 12 else None

    def _subscriber(self, text: str, digits: str, kept: int) -> str | None:
        """A phone number with new digits after the first ``kept``; zeros before the area code, often left out, stay."""
        number = digits[kept:].lstrip("0")
        if not number:
            return None
        least = 10 ** (len(number) - 1)
        new = iter(digits[:-len(number)] + str(least + self._permute(int(number) - least, 9 * least, "phone")))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def card(self, m: re.Match) -> str | None:
        """Payment card numbers with a valid check digit; the new one is valid too."""
        digits = re.sub(r"\D", "", m[0])
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = f"{self._permute(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}d}"
        new = iter(body + check_digit(body))
        return "".join(next(new) if c.isdigit() else c for c in m[0])

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not text:
            return text, 0
        out, at, n = [], 0, 0
        for start, end, new in sorted(self._found(text), key=lambda f: f[0]):
            if start >= at:
                out += [text[at:start], new]
                at, n = end, n + 1
        return "".join([*out, text[at:]]), n

    def _found(self, text: str) -> Iterator[tuple[int, int, str]]:
        kinds: list[tuple[re.Pattern, Callable]] = [(_EMAIL, self.email)] if "@" in text else []
        kinds += [(_PHONE, self.phone)] if "+" in text else []
        kinds += [(_ACCOUNT, self.account), (_SOCIAL, self.social)]
        for pattern, new in [*kinds, (_NATIONAL_PHONE, self.national_phone), (_DATE, self.date), (_ADDRESS, self.address), (_CARD, self.card)]:
            for m in pattern.finditer(text):
                if (value := new(m)) is not None:
                    yield m.start(), m.end(), value


def with_pseudonyms(docs: DataFrame, key: bytes, count_into: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``count_into``.

    All other columns stay (``count_into`` is replaced if it exists). Null and
    empty texts are unchanged and count 0. Keep the key secret: it undoes the
    pseudonyms.
    """
    names = Pseudonyms(key)
    replace = F.udf(lambda text: names.replace(text), "text string, n long")
    done = max([*docs.columns, "done"], key=len) + "_"  # no column has this name
    return docs.withColumn(done, replace("text")).withColumn("text", F.col(done)["text"]) \
        .withColumn(count_into, F.col(done)["n"]).drop(done)
