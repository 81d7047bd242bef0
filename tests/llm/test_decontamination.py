import random

import numpy as np
import pytest

from tabreg.llm import decontamination
from tabreg.llm.decontamination import SeedIndex, benchmark_overlaps, longest, without_benchmark
from tabreg.llm.hashes import word_hashes


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.mark.parametrize("block", [20_000_000, 2_000])
def test_items_are_found_with_replaced_words_and_nothing_else(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(7)
    items = {i: made_up_words(rng, rng.randint(15, 60)) for i in range(40)}
    docs, want = [], set()
    for d in range(120):
        text = made_up_words(rng, 150)
        if d % 2:
            item = items[d % 40]
            changed = [w if rng.random() > 0.1 else "other" for w in item]
            text = text[:70] + [w.upper() + "," for w in changed] + text[70:]
            if changed.count("other") <= 0.2 * len(item):
                want.add((d, d % 40))
        docs.append((d, " ".join(text)))
    docs += [(None, " ".join(items[0])), (500, None), (501, ""), (502, " ".join(items[1][:9])), (503, " ".join(items[1]))]
    want |= {(None, 0), (503, 1)}
    rows = [(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "too short to tell"), (None, None), (3, " ".join(items[3]))]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(rows, "item_id long, text string")
    found = benchmark_overlaps(docs, bench).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(found) == len(got) and len(got & want) >= 0.97 * len(want)
    assert all(i == d % 40 for d, i in got - want)  # items with more words replaced may be found in part
    assert all(0.8 * r.n_words <= r.n_equal <= r.n_words for r in found)
    left = {r.doc_id for r in without_benchmark(docs, bench).collect()}
    assert left == {r.doc_id for r in docs.collect()} - {d for d, _ in got if d is not None}
    assert benchmark_overlaps(docs.limit(0), bench).collect() == benchmark_overlaps(docs, bench.limit(0)).collect() == []


def test_longest_stretch_against_all_stretches():
    rng = np.random.default_rng(3)
    for _ in range(300):
        equal = rng.random(rng.integers(0, 30)) < 0.7
        fits = [b - a for a in range(len(equal) + 1) for b in range(a, len(equal) + 1) if equal[a:b].sum() >= 0.8 * (b - a)]
        start, end = longest(equal)
        assert end - start == max(fits) and equal[start:end].sum() >= 0.8 * (end - start)


def test_a_long_passage_of_a_longer_item_is_found():
    item = [f"w{i}" for i in range(250)]
    words = word_hashes(" ".join(["before"] * 20 + item[50:150] + ["after"] * 20))[0]
    assert [(i, equal) for i, _, _, equal in SeedIndex([(7, " ".join(item))]).overlaps(words)] == [(7, 100)]
