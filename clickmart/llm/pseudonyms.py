"""Personal data replaced by keyed pseudonyms of the same format.

Each validated value is turned into a number, permuted by a keyed Feistel
network within the numbers that its format allows, and written back in that
format. Equal values therefore get equal pseudonyms in every document, and
different values different ones, without any table of values.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 6
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Digits of all scripts by their value, so that numbers are found in any of them.
DIGITS = {c: str(unicodedata.digit(chr(c))) for c in range(0x80, sys.maxunicode + 1) if chr(c).isdecimal()}
# Calling codes of countries, which pseudonyms keep.
CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
MOST_PHONE_DIGITS = 15

# Candidates: e-mail addresses, hexadecimal secrets, IPv4 addresses, dates, and
# digit groups as phone, social security and card numbers write them.
EMAIL = re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@(?:[\w-]+\.)+[^\W\d_]{2,}")
NUMBERS = re.compile(
    r"(?P<secret>\b(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{32,64}\b|\b(?=[0-9A-F]*[0-9])(?=[0-9A-F]*[A-F])[0-9A-F]{32,64}\b)"
    r"|(?P<ip>(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d))"
    r"|(?P<ymd>(?<![\d-])(?:19|20)\d\d([-/.])\d\d?\4\d\d?(?![\d-]))"
    r"|(?P<dmy>(?<![\d-])\d\d?([-/.])\d\d?\6(?:19|20)\d\d(?![\d-]))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)"
    r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network over the next even
    number of bits, repeated until it lands inside (cycle walking)."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            seen = b"%s|%d|%d|%d" % (kind.encode(), size, i, right)
            mixed = int.from_bytes(blake2b(seen, key=key, digest_size=width).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def _refill(text: str, symbols: str, filled: str) -> str:
    """`text` with its characters that are in `symbols` replaced in order by `filled`."""
    new = iter(filled)
    return "".join(next(new) if c in symbols else c for c in text)


def _digits(text: str, key: bytes, kind: str) -> str:
    old = "".join(c for c in text if c in "0123456789")
    return _refill(text, "0123456789", f"{permute(int(old), 10 ** len(old), key, f'{kind}{len(old)}'):0{len(old)}d}")


def luhn_digit(body: str) -> int:
    """The check digit that makes `body` a valid card number."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(body))))
    return -total % 10


def _card(text: str, key: bytes) -> str | None:
    old = "".join(c for c in text if c.isdigit())
    if luhn_digit(old[:-1]) != int(old[-1]):
        return None
    n = len(old) - 1
    body = f"{permute(int(old[:-1]), 10**n, key, f'card{n}'):0{n}d}"
    return _refill(text, "0123456789", f"{body}{luhn_digit(body)}")


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str | None:
    if sum(c.isdigit() for c in text) > MOST_PHONE_DIGITS:
        return None
    code = CALLING_CODE.match(text)
    at = code.end() if code else 0
    return text[:at] + _digits(text[at:], key, "phone")


def _day(text: str, key: bytes, year_first: bool) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    year, month, day = map(int, parts if year_first else parts[::-1])
    swapped = not year_first and month > 12  # month before day
    if swapped:
        month, day = day, month
    try:
        new = date(year, month, day)
    except ValueError:
        return None
    # Only days after the 12th show that the month comes first. Such dates change places
    # among themselves, so none is written like the pseudonym of another date.
    while True:
        days = permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "month first" if swapped else "date")
        new = date.fromordinal(FIRST_DAY + days)
        if not swapped or new.day > 12:
            break
    middle, last = (new.day, new.month) if swapped else (new.month, new.day)
    wide = [f"{middle:02d}", f"{last:02d}"]
    fields = [f"{new.year}", *wide] if year_first else [*wide[::-1], f"{new.year}"]
    return mark.join(fields)


def _letters(text: str, key: bytes) -> str:
    """Letters and digits permuted together, each staying a letter of its case or a digit."""
    sets = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    where = [next((s for s in sets if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, where, strict=True):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, "text" + "".join(s[0] for s in where)), []
    for s in reversed(where):
        value, at = divmod(value, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def _email(text: str, key: bytes) -> str:
    name, host = text.split("@")
    site, top = host.rsplit(".", 1)
    return f"{_letters(name, key)}@{_letters(site, key)}.{top}"


def _secret(text: str, key: bytes) -> str:
    new = f"{permute(int(text, 16), 16 ** len(text), key, f'hex{len(text)}'):0{len(text)}x}"
    return new.upper() if text.isupper() else new


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "secret": _secret,
    "ip": _ip,
    "ymd": lambda t, k: _day(t, k, True),
    "dmy": lambda t, k: _day(t, k, False),
    "phone": _phone,
    "ssn": lambda t, k: _digits(t, k, "ssn"),
    "card": _card,
}


def _as_written(new: str, old: str) -> str:
    """`new` with its digits in the script that `old` uses."""
    other = next((c for c in old if ord(c) in DIGITS), None)
    if other is None:
        return new
    zero = ord(other) - int(DIGITS[ord(other)])
    return new.translate({ord("0") + i: zero + i for i in range(10)})


def mask_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with personal data replaced, and the number of replacements."""
    plain = text if text.isascii() else text.translate(DIGITS)
    parts: list[str] = []
    at = found = 0

    def put(start: int, end: int, new: str | None) -> None:
        nonlocal at, found
        if new is not None:
            parts.extend([text[at:start], _as_written(new, text[start:end])])
            at, found = end, found + 1

    def numbers(start: int, end: int) -> None:
        for m in NUMBERS.finditer(plain[start:end]):
            put(start + m.start(), start + m.end(), REPLACE[m.lastgroup](m[0], key))

    # Numbers are replaced between addresses, so no pseudonym is read again.
    after = 0
    for m in EMAIL.finditer(plain) if "@" in plain else ():
        numbers(after, m.start())
        put(m.start(), m.end(), _email(m[0], key))
        after = m.end()
    numbers(after, len(plain))
    return "".join([*parts, text[at:]]), found


def pseudonymize(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, n_replaced) of every row, with personal data in `text` replaced.

    Covers e-mail addresses, phone numbers, card numbers with a valid check
    digit (the pseudonym has one too), social security numbers, valid IPv4
    addresses and calendar dates, and hexadecimal secrets, in digits of any
    script. Phone numbers keep their country's code. Everything else stays as it
    is. `secret` keys the permutation: the same secret links values
    across tables and runs. A null text stays null with 0 replacements. Rows
    are handled one by one where they are read, without a shuffle.
    """
    sealed = blake2b(secret.encode(), digest_size=32).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else mask_text(t, sealed) for t in batch.column(1).to_pylist()]
            texts, counts = zip(*done, strict=True) if done else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=[key, text, "n_replaced"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, `{text}` string, n_replaced bigint")
