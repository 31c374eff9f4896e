"""Prepare a training corpus: judge, deduplicate, decontaminate and mix documents.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before has kept and the folder of the stored tables, and returns a DataFrame.  ``run``
writes every step's result to the shared checkpoint folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm.decontamination import contaminated
from dealcraft.llm.line_dedup import WHITESPACE, drop_repeated_lines
from dealcraft.llm.near_duplicates import near_duplicate_groups
from dealcraft.llm.quality_classifier import classify, fit_classifier
from dealcraft.llm.source_mixing import mix_sources
from dealcraft.llm.storage import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column ``others``, so that no step meets columns named like its own."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _unpacked(columns: list[str]) -> list[Column]:
    return [F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the stored quality labels, accepts.

    Every row is judged by its text alone, repeated ones and those without a number too; a
    null text counts as empty.
    """
    model = fit_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return classify(_packed(docs), model).where("predicted = 1").select(_unpacked(docs.columns))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those that lose all their words go.

    Documents that had no words stay, a null text as an empty one.  Rows that repeat a
    number count as one document and keep the same lines.
    """
    reduced = drop_repeated_lines(_packed(docs))
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(WHITESPACE)) == "")
    return (reduced.where(~emptied).select(_unpacked(docs.columns))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest number.

    Of rows that repeat a number one stays.  Documents without words or without a number
    are nobody's copies and all stay.
    """
    groups = stored(near_duplicate_groups(docs), "groups").where("doc_id IS NOT NULL")
    copies = groups.where("doc_id <> group_id").select("doc_id")
    again = groups.groupBy("doc_id").count().where("count > 1").select("doc_id").join(copies, "doc_id", "left_anti")
    return (docs.join(copies.unionByName(again), "doc_id", "left_anti").select(docs.columns)
            .unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark.

    All rows of a number go if one of them holds an item; rows without a number stay.
    """
    leaks = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with the number of ``copies`` of each, which replaces a column of that name.

    Documents without a number take part as separate documents and stay without one.
    """
    columns = [c for c in docs.columns if c != "copies"]
    packed = _packed(docs.select(columns))
    unused = (docs.agg(F.min("doc_id")).first()[0] or 0) - 1
    numbered = packed.where("doc_id IS NULL").withColumn("key", F.lit(unused) - F.monotonically_increasing_id())
    keyed = (packed.where("doc_id IS NOT NULL").withColumn("key", F.col("doc_id").cast("long"))
             .unionByName(stored(numbered, "numbered")))
    mix = (mix_sources(keyed.select(F.col("key").alias("doc_id"), "text", F.col("others.source").alias("source")))
           .where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")))
    return keyed.join(mix, "key").select(*_unpacked(columns), "copies")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines_seen_before),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
