import hashlib
import random
from collections import Counter

import pytest

from tabreg.llm.substrings import without_repeated_strings


def plain(rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for (doc, _), d in zip(rows, data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield str(doc), len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("length, seed", [(8, 1), (13, 2), (40, 3)])
def test_against_all_substrings(spark, length, seed):
    rng = random.Random(seed)
    made_up = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [made_up(n) for n in (length - 1, length, length + 3, 5 * length)]
    rows = [(i, made_up(rng.randint(0, 9 * length)) + rng.choice(shared) + made_up(rng.randint(0, 40)) + rng.choice(["", *shared])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * (length - 1)), (103, "y" * (length + 1)), (104, "abc" * 3 * length), (105, rows[0][1]), (106, shared[3][3:-1]), (None, shared[1]), (7, rows[7][1])]
    rows += [(200 + i, "".join(rng.choices("ab", k=length + 2))) for i in range(30)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    got = without_repeated_strings(docs, length).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(plain(rows, length))


def test_empty_table(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
