from tabreg.plans.validation import holdout_split_sizes


def test_sides_are_counted_before_they_are_joined(spark, tmp_path):
    rows = [(i // 2, 1.0) for i in range(40)] + [(99, None)]
    spark.createDataFrame(rows, "id long, exam_score double").write.parquet(f"{tmp_path}/exam_records.parquet")
    sizes = holdout_split_sizes(spark, str(tmp_path))
    found = {r.split: (r.rows, r.ids) for r in sizes.collect()}
    assert found["all"] == (40, 20) and [a + b for a, b in zip(found["train"], found["holdout"])] == [40, 20]
    # An aggregate above the join means that the join gathers every id of a side in one task.
    plan = sizes._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan[: plan.index("Join")]


def test_an_empty_side_has_a_row(spark, tmp_path):
    spark.createDataFrame([], "id long, exam_score double").write.parquet(f"{tmp_path}/exam_records.parquet")
    assert {tuple(r) for r in holdout_split_sizes(spark, str(tmp_path)).collect()} == {("train", 0, 0), ("holdout", 0, 0), ("all", 0, 0)}
