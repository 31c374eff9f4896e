"""Keep documents whose words look like those of a trusted collection.

Words and adjacent word pairs are hashed into buckets.  The log ratio of a
bucket's share among trusted documents to its share among all documents, meaned
over a document's n-grams, is its score; a fixed threshold decides, so a rerun
decides alike.  Two plain rules reject very short and self-repeating texts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.statistics import rule_counts

RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bucketed(block: spans.Block, words: spans.Tokens, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and adjacent pair, case ignored."""
    single = spans.span_hashes(block.data, words.start, words.end, spans.FOLDED_CODES)
    pairs, first = spans.ngrams(single, words.at, 2)
    doc = words.doc
    keys = (np.concatenate([single, pairs]) % spans.U64(buckets)).astype(np.int64)
    return keys, np.concatenate([doc, doc[first]])


def bucket_log_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = 1 << 16,
                      trusted_limit: int = 50_000) -> np.ndarray:
    """Log ratio of trusted to overall share for each bucket, from every text of ``documents``.

    ``trusted`` has the ``doc_id`` of trusted documents; of more than ``trusted_limit``
    a hashed choice of that size is used.  The trusted counts are smoothed towards the
    overall shares with the weight of ``buckets`` n-grams, so a bucket without evidence,
    or a missing trusted set, gives a ratio near zero.
    """
    chosen = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_limit).withColumn("is_trusted", F.lit(True)))
    marked = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("is_trusted", F.lit(False)).alias("is_trusted")))

    def count(batches):
        overall, target = np.zeros(buckets, dtype=np.int64), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            flags = batch.column("is_trusted").to_numpy(zero_copy_only=False).astype(bool)
            for block in spans.blocks(batch.column("text")):
                keys, doc = _bucketed(block, spans.tokens(block), buckets)
                overall += np.bincount(keys, minlength=buckets)
                target += np.bincount(keys[flags[block.first + doc]], minlength=buckets)
        seen = np.flatnonzero(overall)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(overall[seen]), pa.array(target[seen])],
                                         ["bucket", "overall", "target"])

    rows = (marked.mapInArrow(count, "bucket long, overall long, target long").groupBy("bucket")
            .agg(F.sum("overall").alias("overall"), F.sum("target").alias("target")).toPandas())
    overall, target = np.zeros(buckets), np.zeros(buckets)
    overall[rows["bucket"]], target[rows["bucket"]] = rows["overall"], rows["target"]
    share = (overall + 1) / (overall.sum() + buckets)
    return np.log((target + buckets * share) / (target.sum() + buckets)) - np.log(share)


def filter_by_likelihood(documents: DataFrame, trusted: DataFrame, threshold: float = -0.05,
                         buckets: int = 1 << 16, trusted_limit: int = 50_000, min_words: int = 20,
                         max_repeat_percent: int = 30) -> DataFrame:
    """Rule counts, score and verdict of each row of ``documents``.

    A null text has no words.  A text of fewer than ``min_words`` words, or with more
    than ``max_repeat_percent`` percent of them in passages found twice in it, has
    ``base_failed``; any other is ``kept`` if its ``score`` reaches ``threshold``.  A
    text without words scores 0.  Repeated rows each get a row, and further columns
    of the input are ignored.
    """
    ratios = bucket_log_ratios(documents, trusted, buckets, trusted_limit)

    def score(rows, block):
        words = spans.tokens(block)
        counts = rule_counts(block, words, spans.span_hashes(block.data, words.start, words.end))
        keys, doc = _bucketed(block, words, buckets)
        n_terms = np.bincount(doc, minlength=block.size)
        mean = np.bincount(doc, weights=ratios[keys], minlength=block.size) / np.maximum(n_terms, 1)
        failed = (counts["n_words"] < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])
        arrays = [rows.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in RULE_COLUMNS),
                  pa.array(failed), pa.array(~failed & (mean >= threshold)), pa.array(mean)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *RULE_COLUMNS, "base_failed", "kept", "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in RULE_COLUMNS) + ", base_failed boolean, kept boolean, score double"
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(spans.over_texts(score), schema))


def likelihood_filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored document; those labelled as good quality are the trusted ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_by_likelihood(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where("quality = 1"))
