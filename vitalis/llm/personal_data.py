"""Find personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand. A
transducer then rewrites the text, keeping where every written character came from:
look-alike letters and digits become ASCII, spelled digits become digits, and "at" and "dot"
disguises become signs. What is found in the rewritten text is mapped back to the source.
Only lines in which a quick search finds something to rewrite go through the transducer.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind (index into KINDS), start, end (exclusive), in characters

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that do not overlap, in order of kind and start."""
    found: list[Span] = []
    last = 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            found.append((1, *m.span()))
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _DIGITS.sub("", m.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.sub("", m.group())) <= 15:
            found.append((3, *m.span()))
    return found


#: Letters that look like plain Latin ones, in pairs: from other scripts, the long s, the i with and
#: without a dot, and the kelvin sign. Case-blind patterns take the last four for plain letters.
_ALIKE = dict(
    zip(
        "АВЕЅІЈКМНОРСТХУавеѕіјкмнорстхуԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧορνſıİ\u212a",
        "ABESIJKMHOPCTXYabesijkmhopctxydqwABEZHIKMNOPTYXopvsiIK",
        strict=True,
    )
)


def _to_ascii() -> dict[int, str]:
    """One character for one: look-alikes, full-width forms, and digits of any script."""
    table = {ord(a): b for a, b in _ALIKE.items()}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    for c in range(0x80, 0x1FC00):
        if (value := unicodedata.decimal(chr(c), None)) is not None:
            table[c] = str(value)
    return table


_ASCII = np.arange(0x110000, dtype="<u4")
for _code, _plain in _to_ascii().items():
    _ASCII[_code] = ord(_plain)


def in_ascii(text: str) -> str:
    """``text`` with ASCII characters for those that stand for them; keeps the length."""
    if text.isascii():
        return text
    return _ASCII[np.frombuffer(text.encode("utf-32-le"), "<u4")].tobytes().decode("utf-32-le")


#: The digits' names in English, German, Spanish and French.
_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_SPELLED = {name: digit for names in _NAMES for name, digit in zip(names.split(), "0123456789")} | {"oh": "0"}
#: Longer names first, so that none is cut short by one that it begins with.
_DIGIT_WORD = rf"(?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))})"
_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
_DOT_WORD = r"(?:dot|punkt|punto|point)"
_DOT = rf"(?:{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE}| {_DOT_WORD} )"
#: A bare " at " counts only before a host whose dots are disguised too: "at" is also a word.
_AT_WORD = r"(?:at|ät|arroba|arobase)"
_REWRITE = re.compile(
    rf"(?P<at>{_OPEN}(?:{_AT_WORD}|@){_CLOSE}| {_AT_WORD} (?=[a-z0-9-]+{_DOT}[a-z0-9]))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<digits>\b{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})*\b)"
    r"|(?P<plus>\bplus (?=[0-9]|" + _DIGIT_WORD + r"\b))"
    r"|(?P<nothing>[­​-‍⁠﻿]+)",
    re.IGNORECASE,
)
#: Occurs in every line that ``_REWRITE`` matches in; without look-ahead, so that RE2 can search for it.
_HINT = (
    rf"{_OPEN}(?:{_AT_WORD}|@){_CLOSE}| {_AT_WORD} [a-z0-9-]+{_DOT}[a-z0-9]|{_DOT}|\b{_DIGIT_WORD}\b"
    rf"|\bplus (?:[0-9]|{_DIGIT_WORD}\b)|[\x{{ad}}\x{{200b}}-\x{{200d}}\x{{2060}}\x{{feff}}]"
)


def lines_to_rewrite(texts: list[str]) -> list[list[tuple[int, int]]]:
    """Start and end of the lines of each text that may hold something to rewrite; no match spans lines."""
    lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    each = lines.flatten()
    ends = np.cumsum(pc.utf8_length(each).to_numpy() + 1)
    first = lines.offsets.to_numpy()
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    found = np.flatnonzero(pc.match_substring_regex(each, _HINT, ignore_case=True).to_numpy(zero_copy_only=False))
    begins = np.concatenate([[0], ends])
    for line, text in zip(found.tolist(), (np.searchsorted(first, found, side="right") - 1).tolist()):
        base = begins[first[text]]
        out[text].append((int(begins[line] - base), int(ends[line] - 1 - base)))
    return out


class Rewritten:
    """A text in plain characters that knows where each of them came from.

    ``plain`` is the text ``in_ascii``, ``lines`` are its ``lines_to_rewrite``.
    """

    def __init__(self, plain: str, lines: list[tuple[int, int]]) -> None:
        parts: list[str] = []
        self.at, self.source, self.stretch = [], [], []  # by part: first character here, there, and whether 1:1
        size = done = 0

        def add(part: str, start: int, end: int, exact: bool) -> None:
            nonlocal size
            if part:
                parts.append(part)
                self.at.append(size)
                self.source.append((start, end))
                self.stretch.append(exact)
                size += len(part)

        for m in chain.from_iterable(_REWRITE.finditer(plain, *line) for line in lines):
            add(plain[done : m.start()], done, m.start(), True)
            done = m.end()
            if m.lastgroup == "digits":
                words = re.finditer(_DIGIT_WORD, m.group(), re.IGNORECASE)
                for w in words:
                    add(_SPELLED[w.group().lower()], m.start() + w.start(), m.start() + w.end(), False)
            else:
                add({"at": "@", "dot": ".", "plus": "+", "nothing": ""}[m.lastgroup], m.start(), m.end(), False)
        add(plain[done:], done, len(plain), True)
        self.text = "".join(parts)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind a span of this text."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        a = self.source[i][0] + (start - self.at[i] if self.stretch[i] else 0)
        z = self.source[j][0] + end - self.at[j] if self.stretch[j] else self.source[j][1]
        return a, z


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and those with the disguised ones added.

    A disguised span is added where no plain span of its kind overlaps it.
    """
    return next(spans_of_each([text]))


def spans_of_each(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """``all_spans`` of many texts, which is faster than one by one."""
    in_plain = [in_ascii(t) for t in texts]
    for text, plain, lines in zip(texts, in_plain, lines_to_rewrite(in_plain)):
        yield _with_disguised(text, Rewritten(plain, lines))


def _with_disguised(text: str, rewritten: Rewritten) -> tuple[list[Span], list[Span]]:
    plain = plain_spans(text)
    if rewritten.text == text:
        return plain, plain
    taken: list[list[tuple[int, int]]] = [[(a, z) for k, a, z in plain if k == kind] for kind in range(len(KINDS))]
    extra = []
    for kind, a, z in plain_spans(rewritten.text):
        a, z = rewritten.back(a, z)
        at = bisect_right(taken[kind], (a, len(text)))
        if (at == 0 or taken[kind][at - 1][1] <= a) and (at == len(taken[kind]) or taken[kind][at][0] >= z):
            extra.append((kind, a, z))
    return plain, sorted(plain + extra)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{z}" for k, a, z in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with ``<email>`` and the like in place of spans; the first of two that overlap names both."""
    out, done, kind = [], 0, None
    start = end = 0
    for k, a, z in [*sorted(spans, key=lambda s: s[1:]), (-1, len(text) + 1, len(text) + 1)]:
        if kind is not None and a < end:
            end = max(end, z)
            continue
        if kind is not None:
            out += [text[done:start], f"<{KINDS[kind]}>"]
            done = end
        kind, start, end = k, a, z
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The spans of personal data in each row of ``docs``.

    Returns ``row`` (all columns of ``docs``), ``counts`` of plain spans by kind,
    ``plain_spans`` and ``spans`` (``kind:start:end`` by kind and start, comma-joined; in
    characters, end exclusive) and ``masked_text``. A null text has no spans and stays null;
    texts of any length are searched whole.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, plains, spans, texts = [], [], [], []
            values = batch["row"].field(text_col).to_pylist()
            for text, (plain, every) in zip(values, spans_of_each([v or "" for v in values])):
                counts.append([sum(s[0] == k for s in plain) for k in range(len(KINDS))])
                plains.append(written(plain))
                spans.append(written(every))
                texts.append(masked(text, every) if every else text)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(counts, pa.list_(pa.int64())), *(pa.array(x, pa.string()) for x in (plains, spans, texts))],
                ["row", "counts", "plain_spans", "spans", "masked_text"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(search, f"row {kind}, counts array<bigint>, plain_spans string, spans string, masked_text string")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind."""
    found = find_personal_data(docs, text_col)
    return found.select(*[F.col("masked_text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.col("counts")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
