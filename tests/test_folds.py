import hashlib

from pyspark.sql import functions as F

from tabreg.functions.folds import balanced_folds, hash_fold


def _expected_fold(i, k=5, seed=42):
    return 1 + int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) % k


def test_hash_fold_matches_md5_definition(spark):
    df = spark.range(200).select(F.col("id"))
    got = {r["id"]: r["f"] for r in df.select("id", hash_fold("id").alias("f")).collect()}
    assert all(got[i] == _expected_fold(i) for i in range(200))
    got7 = {r["id"]: r["f"] for r in df.select("id", hash_fold("id", 3, 7).alias("f")).collect()}
    assert all(got7[i] == _expected_fold(i, 3, 7) for i in range(200))


def test_balanced_folds_sizes(spark):
    df = spark.range(9).withColumn("v", F.col("id") * 2)
    sizes = sorted((r["fold"], r["count"]) for r in balanced_folds(df, "id", 5).groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [2, 2, 2, 2, 1]


def test_balanced_folds_ignore_partitioning(spark):
    df = spark.range(103).withColumn("v", F.col("id") % 4)
    one = sorted(tuple(r) for r in balanced_folds(df.repartition(1), "id", 5).collect())
    many = sorted(tuple(r) for r in balanced_folds(df.repartition(9), "id", 5).collect())
    assert one == many


def test_balanced_folds_with_repeated_rows(spark):
    rows = [(1, 1.0)] * 7 + [(2, 2.0)] * 3
    df = spark.createDataFrame(rows, "id long, v double")
    sizes = sorted(r["count"] for r in balanced_folds(df, "id", 3).groupBy("fold").count().collect())
    assert sizes == [3, 3, 4]
