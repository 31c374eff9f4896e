"""Drop lines that an earlier document already holds, in DataFrame operations only.

Line hashes are range-partitioned and sorted by document within each hash, so the
first document that holds a line is a running value over the sorted rows.  Decisions
come back as one run-length encoded bitmap of kept lines per document; texts are only
read again to apply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcraft.llm.storage import stored

WHITESPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = (1 << 63) - 1
#: A hash held by more than one row in so many is counted on its own.
HOT_SHARE = 1000
SAMPLED_LINES = 200_000


def _keyed(documents: DataFrame) -> DataFrame:
    """Add the row key: document number (null counts as the largest) and a hash of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)),
                                  "_key": F.xxhash64(text), "_lines": F.split(text, "\n", -1)})


def _line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    """Two 64-bit hashes of every long enough line, with the row key and position."""
    line = F.btrim(F.col("line"), F.lit(WHITESPACE))
    ascii_only = F.octet_length(line) == F.char_length(line)
    folded = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    return (_keyed(documents.select("doc_id", "text"))
            .select("_doc", "_key", F.posexplode("_lines").alias("position", "line"))
            .where(F.char_length(line) >= min_length)
            .select("_doc", "_key", "position", folded.alias("line"))
            .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                    "_doc", "_key", "position"))


def keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Kept lines of each document that loses some: ``_doc``, ``_key``, ``n_dropped``, ``keep``.

    A line's key is the line without outer ASCII white space and with ASCII capitals
    lower-cased.  A key of at least ``min_length`` characters stays only in the document
    with the smallest number that holds it, where all its lines stay.  ``keep`` lists
    runs of kept lines as (first line from 0, number of lines).
    """
    lines = stored(_line_hashes(documents, min_length), "line-hashes")
    key = ["h1", "h2"]
    n_lines = lines.count()
    fraction = min(1.0, SAMPLED_LINES / max(n_lines, 1))
    sampled = lines if fraction == 1.0 else lines.sample(fraction, seed=1)
    # At most HOT_SHARE hashes can each hold a share of 1 / HOT_SHARE of the sample.
    hot = stored(sampled.groupBy(*key).count().where(F.col("count") >= max(n_lines * fraction / HOT_SHARE, 2))
                 .orderBy(F.desc("count"), *key).limit(2 * HOT_SHARE).select(*key), "common-lines")
    hot_first = lines.join(F.broadcast(hot), key).groupBy(*key).agg(F.min("_doc").alias("first_doc"))
    common = lines.join(F.broadcast(hot_first), key)
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy(*key).orderBy("_doc", "position")
    other = (lines.join(F.broadcast(hot), key, "left_anti").repartitionByRange(partitions, *key)
             .withColumn("first_doc", F.first("_doc").over(in_order)))
    columns = ["_doc", "_key", "position", "first_doc"]
    dropped = (common.select(columns).unionByName(other.select(columns)).where("_doc > first_doc")
               .groupBy("_doc", "_key").agg(F.sort_array(F.collect_set("position")).alias("gone")))
    first = F.concat(F.array(F.lit(0)), F.transform("gone", lambda p: p + 1))
    return dropped.select(
        "_doc", "_key", F.size("gone").cast("long").alias("n_dropped"),
        F.zip_with(first, F.concat("gone", F.array(F.lit(None).cast("int"))),
                   lambda start, stop: F.struct(start.alias("first"), (stop - start).alias("n"))).alias("keep"))


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """``documents`` without repeated lines, and the columns ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and becomes empty text.  All input rows and
    columns stay, repeated rows too; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(documents, min_length)
    size = F.size("_lines")
    kept = F.flatten(F.transform("keep", lambda run: F.slice(
        F.col("_lines"), run["first"] + 1, F.coalesce(run["n"], size - run["first"]))))
    order = ["text" if c.lower() == "text" else c for c in documents.columns if c in columns or c.lower() == "text"]
    return (_keyed(documents.select(*columns, "text")).join(bitmaps, ["_doc", "_key"], "left")
            .withColumn("text", F.when(F.col("keep").isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .select(*order, size.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every stored document and a checksum of what stays of its text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


#: The same per stored document, for engines with regular expressions and list functions.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS gone FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
