import re

import pytest

from tabreg.llm.licenses import NAMES, license_expression, license_notices

# Made-up texts that hold licence names, notices and identifier tags.
TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "mit license MIT-License apache license",
    "Released under CC BY-NC 4.0. cc_by cc by",
    "GNU\nGeneral   Public\tLicense; gnu general public licenses",
    "the mitlicense émit license mit licensé",
    "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0\nmore",
    "",
    None,
    "license " * 1000 + "mit license",
]


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    hits = [(i, label) for p, label in NAMES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in hits]
    return len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_names_match_a_plain_word_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "mit license", 2)], "doc_id long, text string, score int")
    rows = license_notices(docs).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert got == {i: plain(t) for i, t in [*enumerate(TEXTS), (None, "mit license")]}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)
    tagged = next(r for r in rows if r.doc_id == 5)
    assert (tagged.labels, tagged.permissive, tagged.score) == ("apache-2.0,gpl-3.0-only,mit", True, 1.0)
    assert license_notices(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "text, names, permissive",
    [
        ("MIT", {"mit"}, True),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT", {"gpl-2.0-only", "mit"}, True),
        ("MIT AND GPL-2.0-only OR GPL-3.0-only", {"mit", "gpl-2.0-only", "gpl-3.0-only"}, False),
        ("MIT and (GPL-2.0-only or BSD-3-Clause)", {"mit", "gpl-2.0-only", "bsd-3-clause"}, True),
        ("MIT OR", {"mit"}, True),
        ("(MIT", {"mit"}, True),
        ("MIT AND (", {"mit"}, True),
        ("MIT some more words", {"mit"}, True),
    ],
)
def test_expressions(text, names, permissive):
    assert license_expression(text) == (names, permissive)


def test_no_expression():
    assert license_expression("") is None
    assert license_expression("OR )") is None
