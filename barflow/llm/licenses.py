"""Finds licence notices in texts: an Aho-Corasick automaton for phrases and tags, a parser for expressions.

Texts are compared word by word: letters A-Z are lower-cased, and a word is a
run of ASCII letters, digits and non-ASCII characters.  One pass of the
automaton finds every notice phrase and every identifier tag.  The expression
after a tag (``MIT OR (Apache-2.0 WITH LLVM-exception)``) is turned into
postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further wordings of notices, and the label each stands for.
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
ALLOWED = ("mit", "apache-2", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "mpl", "mpl-2.0")

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BINDING = {"or": 1, "and": 2, "with": 3}
SYMBOL = re.compile(r"[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?|\S")


def postfix(expression: str) -> list[str]:
    """A licence expression's names and operators in postfix order (shunting-yard).

    Reading stops at the first symbol that cannot continue the expression, as
    a comment's end or prose after it.  An unclosed bracket ends there too.
    """
    output: list[str] = []
    waiting: list[str] = []
    name_expected = True
    for symbol in SYMBOL.findall(expression.lower()):
        if name_expected:
            if symbol == "(" and waiting[-1:] != ["with"]:
                waiting.append(symbol)
                continue
            if symbol in BINDING or not re.match(r"[a-z0-9]", symbol):
                break
            output.append(symbol)
            name_expected = False
        elif symbol == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif symbol in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[symbol]:
                output.append(waiting.pop())
            waiting.append(symbol)
            name_expected = True
        else:
            break
    while name_expected and waiting and waiting.pop() == "(":
        pass  # brackets with nothing in them, then the operator that lacks its right side
    return output + [s for s in reversed(waiting) if s != "("]


def evaluate(expression: str, allowed: frozenset[str]) -> tuple[list[str], bool | None]:
    """The licences an expression names, and whether ``allowed`` ones satisfy it (null: no licence named).

    Either side of ``or`` is enough, ``and`` needs both, and an exception
    added by ``with`` only widens its licence.
    """
    names: list[str] = []
    values: list[tuple[str, bool]] = []
    for symbol in postfix(expression):
        if symbol not in BINDING:
            values.append((symbol, symbol.rstrip("+") in allowed))
            names.append(symbol)
            continue
        (_, right_ok), (left, left_ok) = values.pop(), values.pop()
        if symbol == "with":
            del names[-1]
            values.append((left, left_ok))
        else:
            values.append(("", left_ok or right_ok if symbol == "or" else left_ok and right_ok))
    return names, values[0][1] if values else None


def _automaton(phrases: dict[str, tuple[int, str | None, bool]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, meaning in phrases.items():
        found.add_word(f" {phrase} ", meaning)
    found.make_automaton()
    return found


def scan_licenses(docs: DataFrame, base_phrases: dict[str, str] | None = None,
                  notice_phrases: dict[str, str] | None = None, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Licence labels of every text, with the places of the base phrases.

    Returns per row: ``doc_id``; ``n_words``; ``n_base`` (places where a base
    phrase's words stand consecutively); ``first_word`` and ``last_word``
    (smallest and largest start, in words from 0, else null); ``base_labels``
    and ``labels`` (distinct, sorted, comma-joined; ``labels`` adds notices
    and tagged expressions); ``score`` (0 without any finding, towards 1 with
    each further one); ``permitted`` (whether ``allowed`` licences satisfy
    every tagged expression; null without one).  A null or empty text has no
    words and no labels; repeated rows are scanned one by one.
    """
    base = BASE_PHRASES if base_phrases is None else base_phrases
    notices = NOTICE_PHRASES if notice_phrases is None else notice_phrases
    phrases = {p: (len(p.split()), label, False) for p, label in notices.items()}
    phrases |= {p: (len(p.split()), label, True) for p, label in base.items()}
    phrases[TAG_PHRASE] = (3, None, False)
    permitted_names = frozenset(allowed)
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
              ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
              ("score", pa.float64()), ("permitted", pa.bool_())]

    def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
        words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
        starts, base_labels, labels, places, permitted = [], set(), set(), 0, None
        counted, spaces = 0, 0
        for end, (length, label, is_base) in automaton.iter(line):
            places += 1
            spaces, counted = spaces + line.count(" ", counted, end), end
            if is_base:
                starts.append(spaces - length)
                base_labels.add(label)
            elif label:
                labels.add(label)
            elif permitted is None:
                for expression in TAG.findall(text):
                    names, satisfied = evaluate(expression, permitted_names)
                    labels.update(names)
                    if satisfied is not None:
                        permitted = satisfied and permitted is not False
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(base_labels | labels)), 1 - 0.5**places, permitted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in batches:
            rows = [(doc_id.as_py(), *scan_text(text.as_py() or "", automaton))
                    for doc_id, text in zip(*batch.columns, strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, permitted boolean")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
