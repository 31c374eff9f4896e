import os
import tempfile

from dealcraft.operators import relational as R


def test_project_keeps_drops_and_filters_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b_count", "c", "d_count"])
    assert R.project(df, drop=["c"], contains=["_count"]).columns == ["a"]
    assert R.project(df, keep=["c", "a"]).columns == ["c", "a"]


def test_stack_and_take_splits(spark):
    train = spark.createDataFrame([("1", 0.5)], ["item_id", "deal_probability"])
    test = spark.createDataFrame([("2",)], ["item_id"])
    stacked = R.stack_splits({"train": train, "test": test})
    rows = {(r.split, r.item_id, r.deal_probability) for r in stacked.collect()}
    assert rows == {("train", "1", 0.5), ("test", "2", None)}
    assert [r.item_id for r in R.take_split(stacked, "test").collect()] == ["2"]


def test_head_sample_is_ordered(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], ["id"])
    assert [r.id for r in R.head_sample(df, 2, ["id"]).collect()] == [1, 3]


def test_merge_profiles_keeps_either_side(spark):
    a = spark.createDataFrame([("u1", 1.0), ("u2", 2.0)], ["user_id", "x"])
    b = spark.createDataFrame([("u2", 5), ("u3", 6)], ["user_id", "y"])
    got = {(r.user_id, r.x, r.y) for r in R.merge_profiles(a, b, "user_id").collect()}
    assert got == {("u1", 1.0, None), ("u2", 2.0, 5), ("u3", None, 6)}
