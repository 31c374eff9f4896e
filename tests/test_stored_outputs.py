"""Jobs that store a table do so by default, and a rerun replaces it."""

import os

import pytest

from dealcraft.functions import text as X
from dealcraft.plans import blends
from dealcraft.session import output_path


def test_submissions_are_written_by_default(spark, sf_tiny):
    blends.submission_write(spark, sf_tiny)
    blends.final_blend(spark, sf_tiny)
    for folder in ("submissions", "final_blend"):
        names = os.listdir(output_path(spark, folder).removeprefix("file:"))
        assert any(name.endswith(".csv.gz") and not name.startswith(".") for name in names)


def test_title_words_of_any_length(spark):
    words = ["A-" * 100_000, "Ab-Cd", "AB", "ab", "a-B", "Ab-cD", "12", "Élan", "x" * 100_000]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    assert [r.i for r in df.where(X.is_title_word(df.w)).orderBy("i").collect()] == [0, 1, 7]
