"""Format-preserving pseudonyms for personal data and secrets in text.

Every value found is checked (check digits, ranges, calendar), read as a
number within its format and replaced by another value of the same format: a
Feistel network under a secret key permutes all values of that format.
Equal values get equal pseudonyms, so they stay linked across documents, and
texts keep their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
HEX = "0123456789abcdef"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

FINDER = re.compile(
    r"""
      (?P<email> (?<![\w.+%-]) [\w.+%-]{1,64} @ [A-Za-z0-9-]+ (?:\.[A-Za-z0-9-]+)+ )
    | (?P<secret> (?<=[=:]\ ["']) [A-Za-z0-9_+/-]{16,} (?=["']) | (?<=[=:]["']) [A-Za-z0-9_+/-]{16,} (?=["'])
        | \b(?:AKIA[0-9A-Z]{16} | gh[opsu]_[A-Za-z0-9]{36} | sk-[A-Za-z0-9]{20,})\b )
    | (?P<iban> \b [A-Z]{2} \d{2} (?:\ ?[A-Z0-9]{4}){2,7} (?:\ ?[A-Z0-9]{1,3})? \b )
    | (?P<date> (?<![\w.-]) (?: \d{4}-\d\d-\d\d | \d\d(?P<dot>[./])\d\d(?P=dot)\d{4} ) (?![\w-]) )
    | (?P<ssn> (?<![\w-]) \d{3}-\d{2}-\d{4} (?![\w-]) )
    | (?P<phone> (?<![\w+]) \+\d{1,3} [ .-]? (?:\(\d{1,4}\)|\d{1,4}) (?:[ .-]?\d{2,4}){2,4} (?!\w)
        | (?<!\w) \(\d{3}\)\ ?\d{3}-\d{4} (?!\w) | (?<![\w.-]) \d{3}(?P<dash>[.-])\d{3}(?P=dash)\d{4} (?![\w-]) )
    | (?P<ip> (?<![\w.]) \d{1,3} (?:\.\d{1,3}){3} (?!\w|\.\d) )
    """.replace(r"\d", "[0-9]"),
    re.VERBOSE,
)
#: Groups of digits in a row; a card number may have other numbers beside it.
DIGIT_ROW = re.compile(r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,}(?![\w-])")
CARD_DIGITS = range(13, 20)
#: How card numbers are grouped, by the digits of each group.
CARD_LAYOUTS = {(n,) for n in CARD_DIGITS} | {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 3, 3, 3), (6, 13), (8, 8)}
#: No payment card begins with 0, 1, 20 or 21, but rows of years and small numbers do.
CARD_START = re.compile("2[2-9]|[3-9]")
#: Characters of an account number in each country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Every value holds one of these; lines without them are passed over.
HINT = re.compile("[@=0-9]")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``; under one key and kind, a permutation of all of them.

    A Feistel network over two halves, repeated while the result is ``size``
    or more.
    """
    half = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for i in range(ROUNDS):
            mask = blake2b(f"{kind} {size} {i} {right}".encode(), key=key, digest_size=32).digest()
            left, right = right, (left + int.from_bytes(mask, "big")) % half
        value = left * half + right
        if value < size:
            return value


def recode(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (digits,)) -> str:
    """Permute the characters of ``text`` that lie in one of the alphabets; the others stay in place."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value = 0
    for i, a in places:
        value = value * len(a) + a.index(text[i])
    shape = "".join(str(len(a)) for _, a in places)
    value = permute(value, prod(len(a) for _, a in places), key, f"{kind} {shape}")
    out = list(text)
    for i, a in reversed(places):
        value, at = divmod(value, len(a))
        out[i] = a[at]
    return "".join(out)


def _fill(shape: str, chars: str) -> str:
    """``shape`` with its letters and digits replaced by ``chars`` in order."""
    rest = iter(chars)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def luhn_digit(number: str) -> str:
    """The check digit that payment card numbers end with."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(number)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    number = re.sub(r"\D", "", found)
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    new = recode(number[:-1], key, "card")
    return _fill(found, new + luhn_digit(new))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(found: str, key: bytes) -> str | None:
    whole = found.replace(" ", "")
    country, check, account = whole[:2], whole[2:4], whole[4:]
    if _iban_check(country, account) != check:
        return None
    new = recode(account, key, "iban", (digits, ascii_uppercase))
    return _fill(found, country + _iban_check(country, new) + new)


def _ssn(found: str, key: bytes) -> str | None:
    def valid(x: str) -> bool:
        return x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000"

    if not valid(found):
        return None
    new = recode(found, key, "ssn")
    while not valid(new):
        new = recode(new, key, "ssn")
    return new


def _phone(found: str, key: bytes) -> str | None:
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", found)
    start = code.end() if code else 0
    return found[:start] + recode(found[start:], key, "phone")


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255 or ".".join(map(str, parts)) != found:
        return None
    # each part stays among the numbers with as many digits, so the text keeps its length
    ranges = [next((low, high - low) for low, high in ((0, 10), (10, 100), (100, 256)) if x < high) for x in parts]
    value = 0
    for x, (low, size) in zip(parts, ranges):
        value = value * size + x - low
    value = permute(value, prod(size for _, size in ranges), key, f"ip {ranges}")
    new = []
    for low, size in reversed(ranges):
        value, at = divmod(value, size)
        new.append(str(low + at))
    return ".".join(reversed(new))


def _date(found: str, key: bytes) -> str | None:
    orders = ("ymd",) if found[4] == "-" else ("dmy", "mdy")
    for order in orders:
        parts = dict(zip(order, (int(x) for x in re.split(r"\D", found))))
        try:
            day = date(parts["y"], parts["m"], parts["d"]).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            text = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
            return _fill(found, "".join(text[x] for x in order))
    return None


def _email(found: str, key: bytes) -> str | None:
    name, _, host = found.rpartition("@")
    return f"{recode(name, key, 'email', (ascii_lowercase, ascii_uppercase, digits))}@{host}"


def _secret(found: str, key: bytes) -> str | None:
    prefix = re.match(r"(?:AKIA|gh[opsu]_|sk-)?", found)[0]
    rest = found[len(prefix) :]
    alphabets = (HEX,) if re.fullmatch(f"[{HEX}]+", rest) else (ascii_lowercase, ascii_uppercase, digits)
    return prefix + recode(rest, key, "secret", alphabets)


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "date": _date, "ssn": _ssn, "phone": _phone, "ip": _ip, "card": _card,
}


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if it isn't a valid one of its kind."""
    return KINDS[kind](found, key)


def _iban_ends(found: str) -> list[int]:
    """Where an account number may end in ``found``: at its country's length, or with all of it if that isn't known."""
    length = IBAN_LENGTHS.get(found[:2])
    ends = [m.end() for m in re.finditer(r"\w+", found)]
    return [e for e in ends if e - found.count(" ", 0, e) == length] if length else ends[-1:]


def _card_spans(row: str) -> list[tuple[int, int]]:
    """Where card numbers may lie in a row of digit groups, the likeliest first.

    Numbers grouped as on cards come before the row as a whole, long ones
    before short ones.  Rows of years or of small numbers are no card numbers.
    """
    groups = [m.span() for m in re.finditer("[0-9]+", row)]
    spans = []
    for i, (start, _) in enumerate(groups):
        layout = ()
        for a, end in groups[i : i + max(map(len, CARD_LAYOUTS))]:
            layout += (end - a,)
            if layout in CARD_LAYOUTS and (len(layout) == 1 or CARD_START.match(row, start)):
                spans.append((-sum(layout), start, end))
    sizes = [b - a for a, b in groups]
    whole = [(0, len(row))] if sum(sizes) in CARD_DIGITS and min(sizes) >= 4 and CARD_START.match(row) else []
    return [(start, end) for _, start, end in sorted(spans)] + whole


def pseudonymised(
    text: str, key: bytes, look_up: Callable[[str, str, bytes], str | None] = pseudonym
) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""

    def values(line: str) -> list[tuple[int, int, str]]:
        """(start, end, pseudonym) of every value, in order."""
        out, at = [], 0
        while m := FINDER.search(line, at):
            at = m.start() + 1
            for end in _iban_ends(m[0]) if m.lastgroup == "iban" else (len(m[0]),):
                new = look_up(m.lastgroup, m[0][:end], key)
                if new is not None:
                    at = m.start() + end
                    out.append((m.start(), at, new))
                    break
        cards = []
        for start, end in zip([0, *(x[1] for x in out)], [*(x[0] for x in out), len(line)]):
            for m in DIGIT_ROW.finditer(line, start, end):
                taken = bytearray(len(m[0]))
                for a, b in _card_spans(m[0]):
                    if not any(taken[a:b]) and (new := look_up("card", m[0][a:b], key)) is not None:
                        taken[a:b] = b"\1" * (b - a)
                        cards.append((m.start() + a, m.start() + b, new))
        return sorted(out + cards)

    count = 0
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if HINT.search(line) and (found := values(line)):
            count += len(found)
            parts, at = [], 0
            for start, end, new in found:
                parts += (line[at:start], new)
                at = end
            lines[i] = "".join(parts) + line[at:]
    return "\n".join(lines), count


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its text column and all other columns as they are.

    Null texts stay null; repeated rows stay equal.
    """

    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        remembered = lru_cache(maxsize=1 << 16)(pseudonym)
        for texts in batches:
            yield texts.map(lambda x: pseudonymised(x, key, remembered)[0], na_action="ignore")

    return docs.select(*(replaced(docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns))
