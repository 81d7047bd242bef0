import random

from tabreg.llm.fingerprints import fingerprint_texts, fingerprints_within
from pyspark.sql import functions as F


def test_fingerprints_are_weighted_majorities_of_term_hashes(spark):
    rng = random.Random(2)
    texts = ["", None, "!", "word", "a b", "Same, same same.", "été Wörter 12"] + [" ".join(rng.choices(["of", "language", "words", "Tokenization", "it"], k=n)) for n in (3, 40, 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashed = docs.select("doc_id", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("t")).where("t <> ''").select("doc_id", "t", F.xxhash64("t").alias("h")).collect()
    want = {}
    for i in range(len(texts)):
        votes = [(r.h, 1 + 8 * max(0, len(r.t) - 3)) for r in hashed if r.doc_id == i]
        total = sum(w for _, w in votes)
        want[i] = sum(1 << b for b in range(64) if 2 * sum(w for h, w in votes if h >> b & 1) > total)
    assert {r.doc_id: r.print % 2**64 for r in fingerprint_texts(docs, "doc_id").collect()} == want
    assert fingerprint_texts(docs.limit(0), "doc_id").collect() == []


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(20)]
    signed = lambda x: x - 2**64 if x >> 63 else x
    frame = lambda values: spark.createDataFrame([(signed(v),) for v in values] + [(None,)], "print long")
    got = {(r.query % 2**64, r.print % 2**64, r.distance) for r in fingerprints_within(frame(base), frame(near)).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in base for b in near if (a ^ b).bit_count() <= 3}
