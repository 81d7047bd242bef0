import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components
from tabreg.llm.near_copies import fingerprint, fingerprint_links, near_copies


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprint_matches_the_plain_definition():
    for text in ["", " \t", "One", "one TWO", "É a b C d\x1fe f", "a b c " * 5, "the cat sat on the mat and the cat sat again"]:
        assert fingerprint(text) == plain_fingerprint(text)
    long = " ".join(random.Random(1).choices("abcdefgh", k=70_000))
    assert fingerprint(long) == plain_fingerprint(long)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_exactly_the_fingerprints_within_the_distance(spark, bits):
    rng = random.Random(bits)
    values = {0, 2**64 - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(6):
            values.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), bits)
    rows = links.collect()
    got = components(len(values), lambda i, j, s={(r.a, r.b) for r in rows}: (signed[i], signed[j]) in s)
    want = components(len(values), lambda i, j: i != j and (values[i] ^ values[j]).bit_count() <= bits)
    assert got == want


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7), (None, 3)]
    labels = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({labels[i] for i in range(41)}) == 1
    assert len({labels[i] for i in range(100, 160)}) == 1
    assert labels[200] == labels[201]
    assert len(set(labels.values())) == 3
    assert set(labels) == {*range(41), *range(100, 160), 200, 201}


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["sun", "moon", "star", "sky", "rain", "wind", "snow"], k=300)) for _ in range(5)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(10 + i, t + " extra") for i, t in enumerate(base)] + [(20, base[0].upper()), (21, None), (22, ""), (23, "!"), (24, "!"), (None, base[1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    prints = [plain_fingerprint(t) for _, t in rows]
    label = components(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    least = {k: min(rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None) for k in set(label)}
    want = sorted((str(rows[i][0]), f"{prints[i]:016x}", least[label[i]]) for i in range(len(rows)))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in near_copies(docs).collect()) == want
    assert near_copies(docs.where(F.lit(False))).collect() == []
