"""License scan: notices, identifier tags and the expressions in them.

An Aho-Corasick automaton finds every notice phrase in one pass over a text's
words. Where it meets an identifier tag, the licence expression behind the tag
is parsed with the shunting-yard algorithm and evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellspring.llm.buffers import documents, per_document

# Phrases that every scan counts, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notices, labelled but not counted as base places. Two are how licence texts begin.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
# What may follow an attribution licence's name, and the licence it then is.
CONDITIONS = {
    "cc-by-nc": ["nc", "noncommercial", "non commercial"],
    "cc-by-nd": ["nd", "noderivatives", "no derivatives", "noderivs", "no derivs"],
    "cc-by-sa": ["sa", "sharealike", "share alike"],
}
NOTICE_PHRASES |= {f"{name} {words}": label for label, phrases in CONDITIONS.items() for words in phrases
                   for name in ("cc by", "creative commons attribution", "attribution")}
TAG = "spdx license identifier"

# How freely a text under the licence may be reused; unknown licences give 0.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.5, "agpl": 0.4,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
# Ids are matched by family, longest name first: MIT-0 is mit, GPL-3.0-only is gpl.
FAMILIES = sorted(FREEDOM, key=len, reverse=True)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORDS = bytes.maketrans(
    bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]),
    b" " * 0x30 + b" " * 7 + bytes(range(0x61, 0x7B)) + b" " * 6 + b" " * 5)
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")


def family(name: str) -> str:
    """The licence family of an identifier, or the identifier in lower case."""
    low = name.lower()
    return next((f for f in FAMILIES if low == f or low.startswith(f"{f}-")), low)


def postfix(expression: str) -> list[str]:
    """The expression in postfix order (shunting-yard). Reading stops where the
    expression does, so a comment's end or trailing prose is left out. Raises
    ``ValueError`` if no complete expression is there."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        low = token.lower()
        if operand_next:
            if low in PRECEDENCE or token == ")":
                raise ValueError(f"operand missing in {expression!r}")
            if token == "(":
                held.append(token)
            else:
                out.append(token)
                operand_next = False
        elif low in PRECEDENCE:
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[low]:
                out.append(held.pop())
            held.append(low)
            operand_next = True
        elif token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
    if operand_next or "(" in held:
        raise ValueError(f"incomplete expression {expression!r}")
    return out + held[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """``(families named, freedom)``: ``and`` takes the stricter side, ``or``
    the freer one, ``with`` lifts a licence halfway to free."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            name = family(token)
            stack.append(({name}, FREEDOM.get(name, 0.0)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, (1.0 + a) / 2 if a else a))
        else:
            stack.append((left | right, min(a, b) if token == "and" else max(a, b)))
    return stack[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Phrases stand between single spaces, so only whole words match."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (label, phrase in BASE_PHRASES, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score``
    of one text. ``score`` is the freedom of the strictest licence found; a text
    without any licence grants nothing and gets 0. A phrase within a longer one counts as a
    base place, but the longer one names the licence."""
    text = text or ""
    found = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    line = f" {b' '.join(found).decode('latin-1')} "
    places: list[int] = []
    base: set[str] = set()
    # Licences named so far, (first word, end, label), none within another.
    named: list[tuple[int, int, str]] = []
    tagged, seen, words = False, 0, 0
    for end, (label, counted, length) in _automaton().iter(line):
        words += line.count(" ", seen, end)
        seen = end
        if counted:
            places.append(words - length)
            base.add(label)
        if not label:
            tagged = True
            continue
        start = words - length
        # Of phrases that end together the longest comes first.
        if named and named[-1][0] <= start and named[-1][1] == words:
            continue
        while named and named[-1][0] >= start:
            named.pop()
        named.append((start, words, label))
    labels = base | {label for _, _, label in named}
    freedom = [FREEDOM[label] for _, _, label in named]
    for expression in _TAGGED.findall(text) if tagged else ():
        try:
            names, free = evaluate(expression)
        except ValueError:
            names, free = {"unreadable-tag"}, 0.0
        labels |= names
        freedom.append(free)
    return (len(found), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0))


FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
]
_ARROW = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


def scan_licenses(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Scan the whole text of every row. Null and empty texts have no words, no
    places (null first and last), empty labels and score 0."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [scan(t.as_py()) for t in texts]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_ARROW)]

    return per_document(docs, FIELDS, compute, carry or ["doc_id"], text)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags in every document."""
    return scan_licenses(documents(spark, folder))
