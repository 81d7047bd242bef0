"""Licence notices in texts.

One Aho-Corasick automaton finds licence names, notice phrases and identifier
tags among a text's words. Behind an identifier tag stands an expression such
as "MIT OR (Apache-2.0 AND BSD-3-Clause)", which a shunting-yard parser
evaluates to its licences and to whether they can be met by permissive terms.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.hashes import WORD_BYTES
from tabreg.llm.tables import per_batch, texts
from tabreg.sources.tables import read_table

#: Licence names and the labels they give.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Further names and notices: label, and how sure a text with it carries a notice.
NOTICES = {
    "gnu lesser general public license": ("lgpl", 0.8),
    "gnu affero general public license": ("agpl", 0.8),
    "mozilla public license": ("mpl", 0.8),
    "eclipse public license": ("epl", 0.8),
    "bsd license": ("bsd", 0.8),
    "creative commons": ("cc", 0.5),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by nc": ("cc-by-nc", 0.8),
    "cc by nd": ("cc-by-nd", 0.8),
    "public domain": ("public-domain", 0.3),
    "all rights reserved": ("all-rights-reserved", 0.6),
    "licensed under": ("", 0.6),
    "released under": ("", 0.5),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
}
NAME_CERTAINTY = 0.7
TAG = "spdx license identifier"

#: Identifiers whose terms are permissive, by their first part.
PERMISSIVE = {"mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "0bsd", "bsl", "python", "ncsa"}

_EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\n*<>\"']*)")
_TERM = re.compile(r"[()]|[A-Za-z0-9.+:_-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def license_expression(text: str) -> tuple[set[str], bool] | None:
    """The licences of an identifier expression, and whether permissive terms meet it.

    `with` binds closest (licence with exception), then `and`, then `or`; the
    keywords' case does not matter. Reading stops where the text no longer
    continues the expression. None if nothing can be read.
    """
    terms, operators = [], []

    def apply():
        kind, right, left = operators.pop(), terms.pop(), terms.pop()
        if kind == "with":
            terms.append((left[0], left[1]))
        else:
            terms.append((left[0] | right[0], left[1] and right[1] if kind == "and" else left[1] or right[1]))

    wants_term, depth = True, 0
    for word in _TERM.findall(text):
        low = word.lower()
        if wants_term and low == "(":
            operators.append(low)
            depth += 1
        elif wants_term and low not in _BINDS and low != ")":
            terms.append(({low}, re.split(r"[-.+]", low)[0] in PERMISSIVE))
            wants_term = False
        elif not wants_term and low in _BINDS:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[low]:
                apply()
            operators.append(low)
            wants_term = True
        elif not wants_term and low == ")" and depth:
            while operators[-1] != "(":
                apply()
            operators.pop()
            depth -= 1
        else:
            break
    if wants_term:  # an operator or bracket at the end has nothing to work on
        while operators and wants_term:
            wants_term = operators.pop() == "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return terms[0] if terms else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NAMES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Licence names, labels and certainty of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    n_base, first, last, base, own, doubt, permissive = 0, None, None, set(), set(), 1.0, None
    seen = set()
    for end, phrase in automaton.iter(line):
        if phrase in NAMES:
            n_base += 1
            last = end - len(phrase) - 1
            first = last if first is None else min(first, last)
        seen.add(phrase)
    for phrase in sorted(seen):
        if phrase in NAMES:
            base.add(NAMES[phrase])
            doubt *= 1 - NAME_CERTAINTY
        elif phrase in NOTICES:
            label, certainty = NOTICES[phrase]
            own |= {label} - {""}
            doubt *= 1 - certainty
    if TAG in seen:
        for m in _EXPRESSION.finditer(text):
            if value := license_expression(m[1]):
                own |= value[0]
                permissive = value[1] if permissive is None else permissive and value[1]
                doubt = 0.0
    at = lambda place: None if place is None else line.count(" ", 0, place + 1) - 1
    return {
        "n_words": len(words), "n_base": n_base, "first_word": at(first), "last_word": at(last),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | own)), "score": 1 - doubt, "permissive": permissive,
    }


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of `docs` (doc_id, text).

    Words are runs of digits, letters a-z (A-Z count as them) and characters
    beyond ASCII. `n_base` counts the places of the names in `NAMES`,
    `first_word` and `last_word` are the smallest and largest word number
    where one starts (null without any), `labels` adds what notices and
    identifier tags say to `base_labels`, `score` is the certainty from 0 to 1
    that the text carries a notice, and `permissive` the value of its tags'
    expressions (null without a tag). A null text is empty; a null or repeated
    doc_id keeps its row. Other columns are not read.
    """

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean"

    def step(batch):
        automaton = _automaton()
        rows = [scan(t, automaton) for t in batch.column("text").to_pylist()]
        yield {"doc_id": batch.column("doc_id")} | {c.split()[0]: [r[c.split()[0]] for r in rows] for c in schema.split(", ")[1:]}

    return per_batch(texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"), step, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_table(spark, folder, "documents"))
