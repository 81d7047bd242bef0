import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm import packing
from tabreg.llm.packing import VOCABULARY, pack, packing_plan, places


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, VOCABULARY)


@pytest.mark.parametrize("bound", [None, 7])
def test_every_piece_has_its_place_and_its_tokens(spark, vocabulary, monkeypatch, bound):
    for name in ("_PER_SLOT", "_RUN", "_PER_TASK") if bound else ():
        monkeypatch.setattr(packing, name, bound)
    rng = random.Random(2)
    made_up = ["", None, "Ünï cödé é", "a\x1cb \x85 c", "x <|endoftext|> y<|endoftext|>", "don't you're 12345 ###&&&", "DON'T It'S 'Sir x'd'm'LL \\ a\x01b \x7f", "word " * 300]
    texts = made_up + [" ".join(rng.choices(["alpha", "Beta,", "gamma!", "δελτα", "token-izer"], k=rng.randint(0, 60))) for _ in range(150)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = pack(docs, vocabulary, capacity=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = set()
    for i, t, _ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for n, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            want.add((i, n, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert pack(docs.limit(0), vocabulary, capacity=64).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_whole_and_tight(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([8, 100, 512]))
    lengths = rng.integers(1, capacity + 1, size=int(rng.choice([1, 50, 20_000])))
    if seed == 5:
        lengths[:] = capacity // 2 + 1  # no two of them fit together
    histogram = np.bincount(lengths, minlength=capacity + 1)
    fill, seen = defaultdict(int), defaultdict(set)
    for length, first, times, base, offset in packing_plan(histogram).itertuples(index=False):
        for k in range(times):
            assert first + k not in seen[length]
            seen[length].add(first + k)
            fill[base + k] += length
    assert all(seen[n] == set(range(histogram[n])) for n in range(1, capacity + 1))
    assert max(fill.values()) <= capacity
    least = max(-(-int(lengths.sum()) // capacity), int((lengths > capacity / 2).sum()))
    assert len(fill) <= 1.01 * least + 3


def test_places_of_ten_billion_pieces_are_split_into_short_runs(spark):
    total = 10**10
    histogram = np.zeros(2049, np.int64)
    histogram[2048] = total
    plan = packing_plan(histogram)
    assert len(plan) == 1 and plan["times"][0] == total
    frame = spark.createDataFrame(plan, "length long, first long, times long, base long, offset long")
    listed = places(frame, total)
    assert listed.rdd.getNumPartitions() > 1000
    runs = frame.select(F.size(F.sequence(F.lit(0), F.col("times") - 1, F.lit(packing._RUN))))
    assert runs.first()[0] == total // packing._RUN
    assert len(listed.limit(5).collect()) == 5
