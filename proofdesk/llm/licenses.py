"""Licence notices and identifier tags in texts.

A text is reduced to its lower-case words, and an Aho-Corasick automaton finds every notice phrase
and tag name in one pass, however many phrases there are. What follows an identifier tag is a licence
expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser evaluates it to the choices of licences that it allows.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from typing import TypeVar

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PHRASES = BASE_PHRASES | {
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "isc license": "isc",
    "the unlicense": "unlicense", "boost software license": "bsl", "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain", "all rights reserved": "proprietary",
    "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by", "creative commons attribution noncommercial": "cc-by-nc",
}
T = TypeVar("T")
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier\s*:\s*((?:(?!spdx-license-identifier)[^\n\r])*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
BINDS = {"or": 1, "and": 2, "with": 3}
# Licences that ask for no more than notices.
OPEN = frozenset({"mit", "apache", "bsd", "isc", "unlicense", "bsl", "cc0", "cc-by", "public-domain", "zlib"})
# Identifiers have a version, such as EPL-2.0, or are among these; other words after a tag are prose.
UNVERSIONED = frozenset(PHRASES.values()) | OPEN | {"beerware", "curl", "icu", "json", "libpng", "ncsa", "ntp", "openssl", "postgresql", "ruby", "vim",
                                                    "wtfpl"}
# Choices kept while an expression is evaluated; more are merged into one that holds all their licences.
MOST_CHOICES = 256

# All ASCII but digits and letters to blanks, A-Z to a-z; other bytes belong to words.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))

RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("expression", pa.string()),
    ("open", pa.bool_())])


def family(identifier: str) -> str:
    """The label of a licence identifier: ``GPL-2.0-only`` is ``gpl``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-(v?\d[\d.]*)(-clause)?$", "", name)


def is_identifier(token: str) -> bool:
    """Whether a word names a licence, an exception to one, or a licence that the text itself holds."""
    return bool(re.search(r"\d|-exception|^licenseref-", token.lower())) or family(token) in UNVERSIONED


def parse(expression: str, licence: Callable[[str], T], either: Callable[[T, T], T], both: Callable[[T, T], T]) -> T | None:
    """The value of an expression, from that of each licence's label and what ``or`` and ``and`` make of two; ``with`` keeps
    its licence. None if the expression can't be read: trailing prose after a whole expression is ignored."""
    values: list[T] = []
    pending: list[str] = []

    def apply() -> None:
        word, right, left = pending.pop(), values.pop(), values.pop()
        values.append(either(left, right) if word == "or" else both(left, right) if word == "and" else left)

    operand = True  # whether a licence or an opening bracket comes next
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand:
            if word in BINDS or token == ")" or token != "(" and not is_identifier(token):
                return None
            if token == "(":
                pending.append(token)
            else:
                values.append(licence(family(token)))
                operand = False
        elif word in BINDS:
            while pending and pending[-1] != "(" and BINDS[pending[-1]] >= BINDS[word]:
                apply()
            pending.append(word)
            operand = True
        elif token == ")" and "(" in pending:
            while pending[-1] != "(":
                apply()
            pending.pop()
        else:
            break
    if operand or "(" in pending:
        return None
    while pending:
        apply()
    return values[0]


def evaluate(expression: str) -> list[frozenset[str]] | None:
    """The choices an expression allows, each a set of licences that hold together; None if it can't be read."""
    def distinct(choices: Iterable[frozenset[str]]) -> list[frozenset[str]]:
        found = list(dict.fromkeys(choices))
        return found if len(found) <= MOST_CHOICES else [frozenset().union(*found)]
    return parse(expression, lambda label: [frozenset({label})], lambda a, b: distinct(a + b),
                 lambda a, b: distinct(x | y for x in a for y in b))


def allows_open(expression: str) -> bool | None:
    """Whether a choice that an expression allows asks for notices only; None if it can't be read."""
    return parse(expression, OPEN.__contains__, operator.or_, operator.and_)


def automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*phrases, TAG_WORDS]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, phrases: dict[str, str], finder: ahocorasick.Automaton) -> dict:
    """One row of ``RESULT`` for a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, starts, tagged, blanks, last = set(), set(), [], False, 0, 0
    for end, phrase in finder.iter(line):
        tagged |= phrase == TAG_WORDS
        blanks, last = blanks + line.count(" ", last, end), end
        if phrase in phrases:
            labels.add(phrases[phrase])
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            starts.append(blanks - phrase.count(" ") - 1)
    read = [(e, evaluate(e)) for e in TAG.findall(text)] if tagged else []
    choices = [c for _, c in read if c]
    for choice in choices:
        labels.update(*choice)
    # A tag states the licence; a phrase may only mention it, which several phrases make less likely.
    doubt = 0.05 ** len(choices) * 0.4 ** len(labels) * 0.8 ** max(len(starts) - 1, 0)
    allowed = all(allows_open(e) for e, c in read if c) if choices else labels <= OPEN
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)), "score": 1 - doubt if labels else 0.0,
            "expression": "; ".join(e.strip() for e, c in read if c) or None, "open": allowed if labels else None}


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES) -> Column:
    """A struct of ``RESULT`` for each row's text.

    n_words, n_base: words, and places where a base phrase stands; first_word, last_word: the first
    and last of these, null if none; labels: licences by phrase or tag; score: how sure it is that
    the text is under them; expression: the tags' expressions; open: whether a choice that they
    allow asks for notices only, null without labels. Null texts count as empty.
    """
    @F.arrow_udf(from_arrow_type(RESULT))
    def found(texts: pa.Array) -> pa.Array:
        finder = automaton(phrases)
        return pa.array([scan_text(t.as_py(), phrases, finder) for t in texts], RESULT)
    return found(docs[text])

