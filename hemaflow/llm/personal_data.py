"""Format-preserving pseudonyms for personal data in texts.

Each value found is read as a number within its format, and a keyed permutation of all numbers of
that format gives its pseudonym. Equal values get equal pseudonyms in every document, different
values different ones, and a pseudonym looks like the value did: a card number keeps a valid check
digit, a date stays a date. Without the key nobody can tell which value it was.

Replaced: e-mail addresses, phone numbers (international ones after their country code, and ten
digits written in groups of three, three and four), payment card and account numbers with valid check digits,
social security numbers, IPv4 addresses, days from 1900 through 2099, and quoted hexadecimal secrets.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1), 73_049
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")

# Numbers that start with a digit: address, two ways to write a day, card, social security number.
NUMBER = re.compile(
    r"[0-9](?<![\w.][0-9])(?:"
    r"(?P<address>[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))"
    r"|(?P<ymd>[0-9]{3}([-/.])[0-9]{2}\3[0-9]{2}(?![0-9]))"
    r"|(?P<dmy>[0-9]?([-/.])[0-9]{1,2}\5[0-9]{4}(?![0-9]))"
    r"|(?P<security>[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9]))"
    r"|(?P<card>(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])))"
)
PHONE = re.compile(
    r"[+(0-9](?<![\w+][+(0-9])(?:(?<=\+)[0-9]{1,3}[^\w\n]{1,6}(?P<area>[0-9]{3})|(?<=\()[0-9]{3}|(?<=[0-9])[0-9]{2})"
    r"\)?[^\w\n]{1,6}[0-9]{3}[-. ][0-9]{4}(?![0-9])"
)
# After a plus sign: 11 digits with the country code 1, else 8 to 15, in any groups.
GAP = r"(?:[ \u00a0\u202f]?[-\u2010-\u2013/()]{0,2}[ \u00a0\u202f]?|\.)"
INTERNATIONAL = re.compile(
    rf"\+(?<![\w+]\+)\(?(?P<number>1(?:{GAP}[0-9]){{10}}(?![0-9])|[0-9](?:{GAP}[0-9]){{7,14}}(?![0-9]))"
)
COUNTRY = re.compile(
    r"(?:[0-9]{1,3}(?![0-9])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[^0-9]*"
)
DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
LOCAL = re.compile(r"[\w.%+-]+\Z")
ACCOUNT = re.compile(r"[A-Z]{2}(?<![\w][A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
SECRET = re.compile(r'"([0-9a-f]{32,}|[0-9A-F]{32,})"')


def _check_digit_fits(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c in DIGITS]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0 and any(digits)


def _account_fits(value: str) -> bool:
    plain = value.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _security_fits(value: str) -> bool:
    area, group, serial = value.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Pseudonyms:
    """Keyed permutations of the values of every format."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(maxsize=100_000)(self._of)

    def _noise(self, *parts) -> int:
        return int.from_bytes(hmac.digest(self.key, repr(parts).encode(), hashlib.sha256), "big")

    def _feistel(self, number: int, size: int, form: str, back: bool) -> int:
        """A keyed permutation of 0 to size - 1, or its inverse: rounds on two halves, repeated until within range."""
        a = math.isqrt(size - 1) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(number, b)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if i % 2:
                    left = (left + sign * self._noise(form, i, right)) % a
                else:
                    right = (right + sign * self._noise(form, i, left)) % b
            number = left * b + right
            if number < size:
                return number

    def permuted(self, number: int, size: int, form: str) -> int:
        """A permutation of 0 to size - 1 that leaves no number as it was."""
        step = 1 + self._noise(form, "step") % (size - 1)
        return self._feistel((self._feistel(number, size, form, False) + step) % size, size, form, True)

    def _letters(self, value: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """Permutes digits and letters within their alphabet; other characters stay and don't matter."""
        kinds = [next((k for k in alphabets if c in k), "") for c in value]
        number, size = 0, 1
        for c, kind in zip(value, kinds, strict=True):
            if kind:
                number, size = number * len(kind) + kind.index(c), size * len(kind)
        if size == 1:
            return value
        form = "".join(kind[-1] for kind in kinds if kind)
        number, out = self.permuted(number, size, form), []
        for c, kind in zip(reversed(value), reversed(kinds), strict=True):
            if kind:
                number, at = divmod(number, len(kind))
                c = kind[at]
            out.append(c)
        return "".join(reversed(out))

    def _of(self, kind: str, value: str) -> str:
        if kind == "address":
            parts = [int(x) for x in value.split(".")]
            number = self.permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind in ("ymd", "dmy"):
            day, layout = _read_day(kind, value)
            new = FIRST_DAY + datetime.timedelta(self.permuted((day - FIRST_DAY).days, DAYS, "day"))
            return layout.format(y=new.year, m=new.month, d=new.day)
        if kind == "account":
            # The two check digits follow from the rest.
            country, rest = value[:2], self._letters(value[4:])
            plain = "".join(str(int(c, 36)) for c in rest.replace(" ", "") + country + "00")
            return f"{country}{98 - int(plain) % 97:02}{rest}"
        if kind == "secret":
            return self._letters(value, HEXADECIMAL[value != value.lower() :])
        fits: Callable[[str], bool] | None = {"card": _check_digit_fits, "security": _security_fits}.get(kind)
        value = self._letters(value)
        while fits and not fits(value):  # on through the permutation to the next valid number
            value = self._letters(value)
        return value


def _read_day(kind: str, value: str) -> tuple[datetime.date, str] | None:
    """The day and how it was written; None for days that don't exist or lie outside 1900 to 2099."""
    mark = next(c for c in value if not c.isdigit())
    parts = [int(x) for x in value.split(mark)]
    y, m, d = parts if kind == "ymd" else parts[::-1]
    month_first = kind == "dmy" and m > 12 >= d
    if month_first:
        m, d = d, m
    try:
        day = datetime.date(y, m, d)
    except ValueError:
        return None
    if not 1900 <= y < 2100:
        return None
    names = "{y:04}|{m:02}|{d:02}" if kind == "ymd" else "{m:02}|{d:02}|{y:04}" if month_first else "{d:02}|{m:02}|{y:04}"
    return day, names.replace("|", mark)


def found_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every valid value in the text, in any order; some may overlap."""
    for m in NUMBER.finditer(text):
        kind, value = m.lastgroup, m.group()
        valid = (
            all(int(x) < 256 for x in value.split("."))
            if kind == "address"
            else _read_day(kind, value) is not None
            if kind in ("ymd", "dmy")
            else (_check_digit_fits if kind == "card" else _security_fits)(value)
        )
        if valid:
            yield m.start(), m.end(), kind
    for m in PHONE.finditer(text):
        yield m.start("area") if m["area"] else m.start(), m.end(), "phone"
    for m in INTERNATIONAL.finditer(text):
        yield COUNTRY.match(text, m.start("number")).end(), m.end(), "phone"
    for m in DOMAIN.finditer(text):
        if local := LOCAL.search(text, max(0, m.start() - 64), m.start()):
            yield local.start(), m.start(), "mail"
    at = 0
    while m := ACCOUNT.search(text, at):
        # Words in capitals may follow the number, so shorter values from the same start count too.
        end = m.end()
        while end > m.start() and not _account_fits(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        if end > m.start():
            yield m.start(), end, "account"
        at = max(end, m.start() + 1)
    for m in SECRET.finditer(text):
        yield m.start(1), m.end(1), "secret"


def pseudonymised(text: str, pseudonyms: Pseudonyms) -> tuple[str, int]:
    """The text with every value replaced, and how many were; of overlapping values the first and longest counts."""
    out, at, found = [], 0, 0
    for start, end, kind in sorted(found_values(text), key=lambda x: (x[0], -x[1])):
        if start >= at:
            out += (text[at:start], pseudonyms.of(kind, text[start:end]))
            at, found = end, found + 1
    return "".join([*out, text[at:]]), found


def replace_personal_data(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms for the personal data in ``text_column``, all other columns as they are.

    A null text stays null and an empty one empty. The same key gives the same pseudonyms in every run.
    """

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        pseudonyms = Pseudonyms(key)
        return pa.array((t and pseudonymised(t, pseudonyms)[0] for t in texts.to_pylist()), pa.string())

    return docs.withColumn(text_column, replaced(F.col(f"`{text_column}`").cast("string")))
