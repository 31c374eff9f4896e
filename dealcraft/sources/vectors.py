"""Pretrained word vectors stored as text lines ``word v1 ... vD``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.functions.text import WHITE_SPACE_RUN


def parse_word_vectors(lines: DataFrame, dim: int = 300) -> DataFrame:
    """(word, vector array<float>) per distinct word, from its first valid line in file order.

    A line is split on single spaces after trailing white space is removed;
    it is valid when it holds a non-empty word followed by exactly ``dim``
    numbers, so the ``N dim`` header and short lines drop out.  File order is
    (file path, row index within the file) from the Parquet scan metadata.
    """
    parts = F.split(F.regexp_replace(F.col("line"), WHITE_SPACE_RUN + "$", ""), " ")
    parsed = lines.select(
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("__pos"),
        parts.alias("__p"))
    values = F.transform(F.slice(F.col("__p"), 2, dim), lambda v: v.try_cast("float"))
    cand = parsed.select("__pos", F.col("__p")[0].alias("word"), values.alias("vector"),
                         F.size("__p").alias("__n"))
    valid = cand.where((F.col("__n") == dim + 1) & (F.length("word") > 0)
                       & F.forall("vector", lambda v: v.isNotNull()))
    return valid.groupBy("word").agg(F.min_by("vector", "__pos").alias("vector"))
