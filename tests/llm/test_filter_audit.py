from itertools import permutations

import pytest

from tabreg.llm import filter_audit


def _plain(docs, labels):
    """Every order of the filters applied one after another, document by document."""
    import re

    def fails(doc):
        doc_id, text, _ = doc
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out = set()
        if len(words) < 200:
            out.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            out.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            out.add("C")
        if re.search(r"[#$%&*|]", text):
            out.add("D")
        if any(o[0] < doc_id and (o[1] or "") == text for o in docs):
            out.add("E")
        return out

    failed = {d[0]: fails(d) for d in docs}
    parts = {}
    for d in docs:
        parts.setdefault(d[2] or "", []).append(d[0])
    out, shapley = {}, {}
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                redundant = [i for i in ids if f in failed[i] and i not in left]
                left = [i for i in left if f not in failed[i]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(redundant), sum(failed[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
    return {k: tuple(v + [shapley[k[0], k[1][k[2] - 1]]]) for k, v in out.items()}


def _documents():
    many = " ".join(f"w{i}" for i in range(210))
    texts = ["a short one", many, many + " $", "Few " * 300, many.upper(), None, "", "café " * 250, "no break\u0085"]
    # Smaller ids come later, so files bring originals after their copies.
    return [(100 - i, texts[i % len(texts)], ["web", "books", None][i % 3]) for i in range(60)]


@pytest.mark.parametrize("files", [1, 5])
def test_equals_filters_applied_one_by_one(spark, tmp_path, files):
    docs, labels = _documents(), {100 - i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    size = -(-len(docs) // files)
    for k in range(files):
        part = spark.createDataFrame(docs[k * size : (k + 1) * size], "doc_id long, text string, source string")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = filter_audit.document_filters(spark, str(tmp_path), batches=files)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in got.collect()} == _plain(docs, labels)


def test_files_that_come_later_are_added(spark, tmp_path):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")

    def run():
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        found = filter_audit.count_masks(stream, labels, str(tmp_path / "audit"), 10)
        return {(r["part"], r["mask"]): r["n"] for r in found.collect()}

    spark.createDataFrame([(7, "x", "late"), (8, "x", "late")], schema).write.parquet(str(tmp_path / "in"))
    assert run() == {("late", 1): 1, ("late", 1 | filter_audit.COPY): 1}
    spark.createDataFrame([(3, "x", "early"), (None, "x", "early")], schema).write.mode("append").parquet(str(tmp_path / "in"))
    assert run() == {("early", 1): 1, ("early", 1 | filter_audit.COPY): 1, ("late", 1 | filter_audit.COPY): 2}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.document_filters(spark, str(tmp_path)).count() == 0
