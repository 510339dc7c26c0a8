"""Personal data in texts, replaced by keyed pseudonyms of the same format."""

from __future__ import annotations

import datetime
import hmac
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

_ROUNDS = 6


class Permutation:
    """A keyed permutation of the numbers below ``size`` that leaves none in place.

    A balanced Feistel network permutes the numbers of an even number of bits; results that are too large go through it again.
    Permuting, adding one and going back gives a single cycle, hence no number keeps its value.
    """

    def __init__(self, key: bytes, kind: str, size: int):
        self.key, self.size = hmac.digest(key, f"{kind} {size}".encode(), "sha256"), size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)

    def _mixed(self, step: int, value: int) -> int:
        digest = hmac.digest(self.key, step.to_bytes(1, "big") + value.to_bytes(self.half // 8 + 1, "big"), "sha512")
        return int.from_bytes(digest, "big") & ((1 << self.half) - 1)

    def _feistel(self, value: int, steps: range) -> int:
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            if steps.step > 0:
                for k in steps:
                    left, right = right, left ^ self._mixed(k, right)
            else:
                for k in steps:
                    left, right = right ^ self._mixed(k, left), left
            value = left << self.half | right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        if self.size < 2:
            return value
        moved = (self._feistel(value, range(_ROUNDS)) + 1) % self.size
        return self._feistel(moved, range(_ROUNDS - 1, -1, -1))


@lru_cache(1000)
def _permutation(key: bytes, kind: str, size: int) -> Permutation:
    return Permutation(key, kind, size)


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_ALPHABET_OF = {c: a for a in _ALPHABETS for c in a}


def permute_characters(key: bytes, kind: str, value: str) -> str:
    """``value`` with digits and ASCII letters permuted together, each within its kind; other characters stay."""
    number, size = 0, 1
    for c in value:
        if a := _ALPHABET_OF.get(c):
            number, size = number * len(a) + a.index(c), size * len(a)
    number, out = _permutation(key, kind, size)(number), []
    for c in reversed(value):
        if a := _ALPHABET_OF.get(c):
            number, at = divmod(number, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def _with_digits(pattern: str, digits: str) -> str:
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that a card number's other digits call for."""
    doubled = sum(sum(divmod(int(d) * 2, 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _card(key: bytes, m: re.Match) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_characters(key, "card", digits[:-1])
    return _with_digits(m[0], body + luhn_digit(body))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(key: bytes, m: re.Match) -> str | None:
    plain = m[0].replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = permute_characters(key, f"iban {plain[:2]}", plain[4:])
    new = iter(plain[:2] + _iban_check(plain[:2], account) + account)
    return "".join(c if c == " " else next(new) for c in m[0])


def _phone(key: bytes, m: re.Match) -> str:
    code = re.match(r"\+\d{1,3}", m[0])
    start = code.end() if code else 0
    digits = re.sub(r"\D", "", m[0][start:])
    return m[0][:start] + _with_digits(m[0][start:], permute_characters(key, f"phone {m[0][:start]}", digits))


def _address(key: bytes, m: re.Match) -> str | None:
    parts = [int(p) for p in m[0].split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, _permutation(key, "address", 1 << 32)(int.from_bytes(bytes(parts), "big")).to_bytes(4, "big")))


_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def _date(key: bytes, m: re.Match) -> str | None:
    """A date of 1900 to 2099 as year-month-day or day-month-year; month-day-year where only that is valid."""
    a, mark, b, c = m["a"], m["mark"], m["b"], m["c"]
    order = (a, b, c) if len(a) == 4 else (c, b, a) if int(b) <= 12 else (c, a, b)
    try:
        day = datetime.date(*map(int, order)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    new = datetime.date.fromordinal(_FIRST_DAY + _permutation(key, "date", _LAST_DAY - _FIRST_DAY + 1)(day - _FIRST_DAY))
    year, month, on = f"{new.year}", f"{new.month:02d}", f"{new.day:02d}"
    out = (year, month, on) if len(a) == 4 else (on, month, year) if int(b) <= 12 else (month, on, year)
    return mark.join(out)


def _email(key: bytes, m: re.Match) -> str:
    name, _, host = m[0].rpartition("@")
    return f"{permute_characters(key, 'email ' + host.lower(), name)}@{host}"


def _secret(key: bytes, m: re.Match) -> str:
    return m["name"] + permute_characters(key, "secret", m["value"])


#: Kinds of personal data: what they look like, and what checks and replaces a match (None: leave it).
KINDS: tuple[tuple[str, str, Callable], ...] = (
    ("secret", r"(?P<name>(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[ \t]*[=:][ \t]*[\"']?)(?P<value>[A-Za-z0-9_\-./+]{8,})", _secret),
    ("email", r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}", _email),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    ("card", r"(?<![\d.])(?:\d{13,19}|\d{4}(?P<gap>[ \-])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ \-]\d{6}[ \-]\d{5})(?!\d)", _card),
    ("date", r"(?<![\d.\-/])(?P<a>\d{4}|\d{1,2})(?P<mark>[\-./])(?P<b>\d{1,2})(?P=mark)(?P<c>(?<=\d\d\d\d.\d.)\d{1,2}|(?<=\d\d\d\d.\d\d.)\d{1,2}|\d{4})(?![\d\-/]|\.\d)", _date),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    ("phone", r"(?<![\d+])(?:\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}[ .\-]\d{4}|\d{3}[.\-]\d{3}[.\-]\d{4})(?!\d)", _phone),
    ("social security number", r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])", lambda key, m: permute_characters(key, "ssn", m[0])),
)
_PATTERNS = tuple((kind, re.compile(pattern), replace) for kind, pattern, replace in KINDS)
#: Where a text may hold any of them at all.
_HINT = {"secret": re.compile(r"[=:]"), "email": re.compile("@")}
_DIGITS = re.compile(r"\d[\d.\-/() ]{5}")


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with its personal data replaced, and how many values were."""
    if not text:
        return text, 0
    digits, n = _DIGITS.search(text) is not None, 0
    for kind, pattern, replace in _PATTERNS:
        if not (_HINT[kind].search(text) if kind in _HINT else digits):
            continue

        def new(m: re.Match) -> str:
            nonlocal n
            value = replace(key, m)
            n += value is not None
            return m[0] if value is None else value

        text = pattern.sub(new, text)
    return text, n


def pseudonymised(key: str, text: str = "text") -> Column:
    """A struct of each row's text with pseudonyms (``text``) and how many it has (``n_replaced``)."""
    secret = key.encode()

    @F.pandas_udf("struct<text:string, n_replaced:int>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, secret) for t in texts], columns=["text", "n_replaced"])

    return replaced(text)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all else, null and empty texts too, stays as it is.

    E-mail names, phone numbers, IPv4 addresses, dates, card numbers and IBANs (with valid check digits), US social
    security numbers and the values of keys and passwords become other valid values of the same format. Equal
    values become equal pseudonyms in all documents, so that records stay linked; only ``key`` can undo this. If there is a
    column ``n_chars``, it gets the new length.
    """
    own = docs.withColumn("text", pseudonymised(key)["text"])
    if "n_chars" in docs.columns:
        own = own.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return own
