import os

import pytest

import corpus_pipeline
from tabreg.sources.tables import read_table


@pytest.fixture
def folder(spark, data_root, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    read_table(spark, os.path.join(data_root, "sf0.001"), "benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_an_empty_table_goes_through_all_stages(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_one_document_of_each_group_of_copies_stays(spark, data_root, folder):
    text = "the quick brown fox jumps over the lazy dog near the old river bank while children play"
    other = "completely different words describe how bread is baked slowly inside a warm stone oven"
    rows = [(3, text), (1, text), (2, text), (9, other), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], read_table(spark, os.path.join(data_root, "sf0.001"), "documents").schema)
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 9]


def test_documents_with_a_benchmark_item_go(spark, folder):
    item = read_table(spark, folder, "benchmark").orderBy("item_id").first()["text"]
    clean = "a clean text about gardens and rain that no test has ever asked anything about at all"
    docs = spark.createDataFrame([(1, f"before it {item} and after it", "en"), (2, clean, "en"), (3, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.no_benchmark(spark, docs, folder).collect()) == [2, 3]
