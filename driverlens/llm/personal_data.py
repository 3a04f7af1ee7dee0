"""Personal data in text: e-mail, network and phone numbers and cards, also when disguised.

Plain identifiers are found in the text as it stands.  A second search reads
the text through transducers that undo common disguises: look-alike letters
and digits, digits written as words, and "(at)" or "[dot]".  The transducers
remember where every character came from, so each span refers to the source
text, whatever its length was after normalisation.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# digits that follow a digit cannot begin a number; saying so keeps long digit runs linear
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ outwards so that long words cost nothing extra."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in found.split(".")]  # zeros may be thousands
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def find_plain(text: str) -> list[Span]:
    """Identifiers written plainly, leftmost and without overlap within each kind."""
    spans = [("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m.group())]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


# Cyrillic and Greek letters that look like Latin ones, in that order.
_LOOKS = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovi",
)


@cache
def _plain_character(c: str) -> str:
    """The ASCII character that ``c`` stands for or looks like, else ``c``."""
    digit = unicodedata.digit(c, None)
    folded = str(digit) if digit is not None else unicodedata.normalize("NFKC", c).translate(_LOOKS)
    return folded if len(folded) == 1 and folded.isascii() else c


_DIGITS = {
    word: str(digit)
    for digit, words in enumerate(
        ("zero oh null cero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
    )
    for word in words.split()
}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_SPELLED = re.compile(rf"\b(?:plus[\s-]+)?{_DIGIT}(?:[\s,-]+(?:{_DIGIT}|[0-9])\b){{3,}}", re.IGNORECASE)
# White space before a bracket belongs to the disguise.  Matches begin at its first character only, so long runs cost little.
_OPEN, _CLOSE = r"(?:(?<!\s)\s+)?[\[({<]\s*", r"\s*[\])}>]\s*"
# A bare "at" is a word like any other unless a disguised dot follows.
_HIDDEN_AT = re.compile(
    rf"{_OPEN}(?:at|@){_CLOSE}|(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s*[\[({{<]\s*(?:dot|\.)|\s+dot\s))", re.IGNORECASE
)
_HIDDEN_DOT = re.compile(rf"{_OPEN}(?:dot|\.){_CLOSE}|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.IGNORECASE)


def _spelled_digits(found: re.Match) -> str:
    parts = re.findall(r"[a-z]+|[0-9]", found.group().lower())
    return "".join("+" if p == "plus" else _DIGITS.get(p, p) for p in parts)


class Aligned:
    """A rewritten text whose every character knows the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        """Replace every match; each new character stands for the whole match."""
        matches = list(pattern.finditer(self.text))
        if not matches:
            return
        text, starts, ends, done = [], [], [], 0
        for m in matches:
            new = replace(m)
            text += [self.text[done : m.start()], new]
            starts += [*self.starts[done : m.start()], *[self.starts[m.start()]] * len(new)]
            ends += [*self.ends[done : m.start()], *[self.ends[m.end() - 1]] * len(new)]
            done = m.end()
        self.text = "".join([*text, self.text[done:]])
        self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def find_disguised(text: str) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of ``text``."""
    plain = text if text.isascii() else text.translate({ord(c): _plain_character(c) for c in set(text) if not c.isascii()})
    aligned = Aligned(plain)
    aligned.rewrite(_HIDDEN_AT, lambda _: "@")
    aligned.rewrite(_HIDDEN_DOT, lambda _: ".")
    aligned.rewrite(_SPELLED, _spelled_digits)
    if aligned.text == text:
        return []
    return [(kind, *aligned.source(start, end)) for kind, start, end in find_plain(aligned.text)]


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and disguised ones that reach beyond them.

    A disguised span may hold a plain one, which found only the undisguised
    part of the same identifier; one inside a plain span of its kind adds nothing.
    Spans are ordered by start, then by kind as in ``KINDS``.
    """
    plain = find_plain(text or "")
    ends = {kind: ([s[1] for s in plain if s[0] == kind], [s[2] for s in plain if s[0] == kind]) for kind in KINDS}

    def within_plain(span: Span) -> bool:
        starts, stops = ends[span[0]]  # without overlap, so only the last one that begins before can hold the span
        before = bisect_right(starts, span[1])
        return before > 0 and span[2] <= stops[before - 1]

    more = [s for s in find_disguised(text or "") if not within_plain(s)]
    return plain, sorted({*plain, *more}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, plain, spans)`` for every row of ``docs(doc_id, text, ...)``.

    Both are arrays of ``(kind, start, end)`` in code points, ``end``
    exclusive: identifiers written plainly, and all of them.  Null and empty
    texts have none; the time for a long text grows with its length only.  Repeated rows give repeated results; other columns are
    not read.
    """
    ship_package(docs.sparkSession)
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {spans}, spans {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda found: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
        return pd.DataFrame([map(named, find_identifiers(t)) for t in texts], columns=["plain", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document: plain ones counted and hashed, all of them listed."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    counts = [
        F.size(F.array_remove(F.transform("plain", lambda s: s.kind == kind), False)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
