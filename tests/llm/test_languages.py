import os
import random

from pyspark.sql import functions as F

from tabreg.llm.languages import corpus_languages, document_records, identify, keep_known_languages, page_records

# Made-up words of three invented languages.
WORDS = {"aa": ["tolan", "meri", "sutola", "relan"], "bb": ["krizk", "vrozk", "zkriv", "okrz"], "cc": ["üböl", "äböt", "töbül", "lüb"]}


def corpus(spark, extra=()):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(1, 60))), lang, f"src{i % 3}") for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    return spark.createDataFrame([*rows, *extra], "doc_id long, text string, lang string, source string"), {r[0]: r[2] for r in rows}


def test_held_out_labels_and_odd_rows(spark):
    odd = [(1000, None, "aa", "src0"), (1001, "", None, None), (1002, "12 !!", "bb", None), (1003, "krizk vrozk okrz zkriv krizk", None, None), (1004, "krizk vrozk okrz zkriv krizk", "aa", "new"), (None, "meri", "aa", "src1"), (1005, "漢字仮名交文 " * 30, None, "src0")]
    docs, truth = corpus(spark, odd)
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    found = {r.doc_id: r for r in identify(document_records(hidden), ["doc_id"]).collect()}
    assert len(found) == 307
    odd_ids = [i for i in truth if i % 2]
    assert sum(found[i].language == truth[i] for i in odd_ids) > 0.97 * len(odd_ids)
    assert [found[i].accepted for i in (1000, 1001, 1002, 1005)] == [False] * 4
    assert found[1003].language == found[1004].language == "bb"
    kept = {r.doc_id for r in keep_known_languages(docs.withColumn("prior", F.lit(1))).collect()}
    assert kept == {*truth, 1003, 1004, None}


def test_a_rare_language_stays_known_among_many_other_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS["aa"], k=30)), "aa", "src") for i in range(2000)]
    rows += [(i, " ".join(rng.choices(WORDS["cc"], k=60)), "cc", "src") for i in range(3000, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in identify(document_records(docs), ["doc_id"], training_rows=200).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows)


def test_empty_table(spark):
    docs, _ = corpus(spark)
    assert identify(document_records(docs.limit(0)), ["doc_id"]).collect() == []


def test_page_evidence(spark):
    html = "<html class='x' lang=\"FR\"><script>var a = '<p>';</script><body>Oui &amp; <b>non</b></body>"
    row = page_records(spark.createDataFrame([(1, "https://u@Blog.Example.org:8080/a?b", html), (2, None, None)], "page_id long, url string, html string")).collect()
    assert (row[0].text.split(), row[0].declared, row[0].host, row[0].suffix) == (["Oui", "non"], "fr", "blog.example.org", "org")
    assert row[1][2:] == (None, None, None, None)


def test_declared_languages_of_the_shared_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    both = corpus_languages(spark, folder).where("doc_id is not null").join(docs, "doc_id")
    good, n = both.agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert good > 0.98 and n == docs.count()
