import re

import numpy as np
import pytest

from tabreg.llm import shingle_joins


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _plain(rows):
    """All pairs compared; the smallest id that each document reaches."""
    sets = {i: _shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in ids}


def _edited(words, n, rng):
    words = list(words)
    for at in rng.integers(0, len(words), n):
        words[at] = f"x{rng.integers(1 << 30)}"
    return words


def _corpus():
    rng = np.random.default_rng(7)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 4000, n)]
    base, passage, out = words(160), words(60), []
    out += [_edited(base, rng.integers(0, 7), rng) for _ in range(150)]  # a crowd of near copies, some too far from it
    out += [words(120) + passage for _ in range(60)]  # texts that only share a passage
    for _ in range(40):  # chains, in which the ends are not similar
        text = words(int(rng.integers(8, 300)))
        for _ in range(4):
            out.append(text)
            text = _edited(text, max(1, len(text) // 60), rng)
            text = text[: len(text) - int(rng.integers(0, 4))]
    texts = [" ".join(w) for w in out] + [None, "", " \t\n", "one", "One", "a b c", "a  B\tc", "a b c d", "no break space here", "É a b c", "é a b c"]
    texts += [" ".join(out[0]).upper(), " ".join(out[1]), "z " * 5000]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)) * 3, texts)]


@pytest.mark.parametrize("frequent", [3, 30])
def test_equals_comparing_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(shingle_joins, "LEAST_FREQUENT", frequent)
    rows = _corpus()
    got = shingle_joins.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    expected = _plain(rows)
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert len({c for _, c in expected.values()}) > 100


def test_repeated_rows_missing_ids_and_other_columns(spark):
    rows = [(5, "a b c d e", "x"), (5, "a b c d e", "x"), (None, "a b c d e", "x"), (2, "A b c d e", None)]
    got = shingle_joins.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, None), (2, 2), (5, 2), (5, 2)]


def test_no_documents(spark):
    assert shingle_joins.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
