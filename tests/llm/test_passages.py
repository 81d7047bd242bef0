import random

import numpy as np
from pyspark.sql import functions as F

from tabreg.llm.hashes import shingle_hashes, window_minima, word_hashes
from tabreg.llm.passages import cut_words, paragraphs, without_repeats


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_hashes_depend_on_the_words_alone():
    a, b = word_hashes("One, two  THREE üx")[0], word_hashes("three... Two one üx")[0]
    assert a[0] == b[2] and a[1] == b[1] and a[2] == b[0] and a[3] == b[3] and len(set(a)) == 4
    words = word_hashes("x y z a b c d e q a b c d e")[0]
    shingles = shingle_hashes(words, [0, 1, 2, 3, 4])
    assert shingles[3] == shingles[9] and len(set(shingles)) == 9
    x = np.random.default_rng(0).integers(0, 99, 40).astype(np.uint64)
    for width in (1, 2, 7, 16, 39, 40, 50):
        w = min(width, 40)
        assert (window_minima(x, width) == [x[i : i + w].min() for i in range(41 - w)]).all()


def test_paragraphs_are_cut_at_the_lowest_hash_of_every_window():
    rng = random.Random(4)
    for n in (0, 3, 5, 8, 30, 500):
        shingles, first, start, _ = paragraphs(made_up_words(rng, n))
        want = {0} if len(shingles) else set()
        for i in range(max(0, len(shingles) - min(16, len(shingles)) + 1)):
            if len(shingles):
                window = shingles[i : i + 16]
                want |= {i + int(k) for k in np.flatnonzero(window == window.min())}
        assert set(first[:-1]) == want and first[-1] == len(shingles) and len(start) == n


def test_passages_inside_other_texts_go_once_and_clean_texts_stay(spark):
    rng = random.Random(9)
    passage, line = made_up_words(rng, 80), made_up_words(rng, 12)
    rows = [(i, f"{made_up_words(rng, 60)} {passage} {made_up_words(rng, 60)}", "é") for i in (3, 4, 5, 6)]
    rows += [(i, f"{line}\n{made_up_words(rng, 90)}", None) for i in range(10, 20)]
    rows += [(30, None, "x"), (31, "", "x"), (32, "a b c", "x"), (33, "a b c", "x"), (None, passage, "x"), (2**40, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, again string").withColumn("source", F.array("doc_id"))
    found = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert len(found) == len(rows)
    middle = " ".join(passage.split()[30:50])
    for i, text, _ in rows[:4]:
        assert (middle in found[i].text) == (i == 3)
        assert text[:250] == found[i].text[:250] and text[-250:] == found[i].text[-250:]
        assert len(text.encode()) == len(found[i].text.encode()) + found[i].n_removed and found[i].source == [i]
    assert found[3].n_removed == 0 and found[4].n_removed > 300
    assert all(found[i].text == text and found[i].n_spans == 0 for i, text, _ in rows[4:14])
    assert [found[i].text for i in (30, 31, 32, 33)] == ["", "", "a b c", "a b c"]
    assert found[2**40].text == "" and len(found[None].text.split()) < 40
    assert without_repeats(docs.limit(0)).collect() == []


def test_similar_long_repeats_are_one_group(spark):
    text = "one two three four five six seven eight nine ten " * 12
    docs = spark.createDataFrame([(1, text), (2, text + "x"), (3, "y " + text)], "doc_id long, text string")
    left = {r.doc_id: r.n_removed for r in without_repeats(docs).collect()}
    assert left[2] > 400 and left[3] > 400


def test_cutting_keeps_the_other_bytes():
    text = "é" + made_up_words(random.Random(1), 200)
    _, _, start, end = paragraphs(text)
    assert cut_words(text, [], start, end) == (text, 0, 0)
    assert cut_words(text, [(0, 120), (90, 200)], start, end) == ("", len(text.encode()), 1)
    words = text.split()
    left, removed, spans = cut_words(text, [(10, 50), (60, 100)], start, end)
    assert left.split() == words[:10] + words[50:60] + words[100:] and removed == len(text.encode()) - len(left.encode()) and spans == 2


def test_passages_with_a_changed_word_go_to_their_ends(spark):
    rng = random.Random(5)
    rows, own = [], {}
    for i in range(0, 120, 2):
        passage = made_up_words(rng, rng.choice([30, 60, 80])).split()
        changed = list(passage)
        if len(passage) > 30:
            changed[len(passage) // 2] = "changed"
        for k, words in ((i, passage), (i + 1, changed)):
            before, after = made_up_words(rng, 50), made_up_words(rng, 50)
            rows.append((k, " ".join([before, *words, after])))
            own[k] = f"{before} {after}".split()
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k] == text for k, text in rows if k % 2 == 0)
    assert all(found[k].split() == own[k] for k in found if k % 2)


def test_a_common_line_does_not_hide_the_passage_around_it(spark):
    rng = random.Random(6)
    line = made_up_words(rng, 18)
    rows = [(i, f"{made_up_words(rng, 40)} {line} {made_up_words(rng, 40)}") for i in range(20)]
    passage = f"{made_up_words(rng, 6)} {line} {made_up_words(rng, 6)}"
    rows += [(i, f"{made_up_words(rng, 40)} {passage} {made_up_words(rng, 40)}") for i in (30, 31, 32)]
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == text for i, text in rows[:21])
    assert [len(found[i].split()) for i in (31, 32)] == [80, 80]
