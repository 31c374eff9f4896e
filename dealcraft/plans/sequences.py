"""Word indices, id sequences and embedding tables for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import text as X
from dealcraft.operators.ranking import row_number_by_range
from dealcraft.operators.scaling import apply_label_codes, fit_label_codes
from dealcraft.session import output_path
from dealcraft.sources.tables import fill_missing, listings, read_table
from dealcraft.sources.vectors import parse_word_vectors

KEY = ["split", "item_id"]
NUM_WORDS = 200_000
SEQUENCE_LENGTH = 100
EMBEDDING_DIM = 300


def title_description_words(df: DataFrame) -> F.Column:
    text = F.concat(X.text_or_empty("title"), F.lit(" "), X.text_or_empty("description"))
    return X.index_words(text)


def text_listings(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return listings(spark, data_dir, ["title", "description", *extra])


def fit_word_index(docs: DataFrame) -> DataFrame:
    """(word, word_id, n): ids from 1 by falling occurrence count, ties by word."""
    counts = docs.select(F.explode(title_description_words(docs)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = row_number_by_range(counts, [], [F.col("n").desc(), F.col("word")], "word_id", start=1)
    return ranked.select("word", F.col("word_id").cast("int"), "n")


def word_index_fit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Word index over title and description of all listings, stored for later jobs."""
    return store_word_index(fit_word_index(text_listings(spark, data_dir)), out_path or output_path(spark, "word_index"))


def store_word_index(index: DataFrame, path: str) -> DataFrame:
    """Write the word index for later jobs (rerun replaces it) and return the stored table."""
    index.write.mode("overwrite").parquet(path)
    return index.sparkSession.read.parquet(path)


def to_sequences(docs: DataFrame, index: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """(split, item_id, ids): word ids in text order, unknown words and ids >= ``num_words`` dropped.

    The index is cut to ids below ``num_words`` before it is broadcast, so the
    broadcast side never exceeds ``num_words`` rows.
    """
    small = index.where(F.col("word_id") < num_words).select("word", "word_id")
    pos = docs.select(*KEY, F.posexplode(title_description_words(docs)).alias("pos", "word"))
    found = pos.join(F.broadcast(small), "word")
    seqs = found.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "word_id"))).alias("__s"))
    seqs = seqs.select(*KEY, F.transform("__s", lambda s: s["word_id"]).alias("ids"))
    return docs.select(*KEY).join(seqs, KEY, "left") \
        .select(*KEY, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))


def text_to_sequences(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS,
                      index_path: str | None = None) -> DataFrame:
    """Each listing's title and description as word ids (a stored index is reused when given)."""
    docs = text_listings(spark, data_dir)
    index = spark.read.parquet(index_path) if index_path else fit_word_index(docs)
    return to_sequences(docs, index, num_words)


def pad_right(ids: F.Column, length: int) -> F.Column:
    """First ``length`` ids, then zeros up to ``length``."""
    return F.concat(F.slice(ids, 1, length),
                    F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(ids), F.lit(0))))


def pad_sequences(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Word-id lists cut or right-padded with 0 to exactly ``length`` ids."""
    seqs = text_to_sequences(spark, data_dir)
    return seqs.select(*KEY, pad_right(F.col("ids"), length).alias("padded"))


def word_vector_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with their 300-float vectors from the text vector lines."""
    return parse_word_vectors(read_table(spark, data_dir, "word_vector_lines"), EMBEDDING_DIM)


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed words (ids below 200,000) with their counts and whether a pretrained vector exists."""
    index = word_index_fit(spark, data_dir).where(F.col("word_id") < NUM_WORDS)
    vec_words = word_vector_parse(spark, data_dir).select("word", F.lit(True).alias("has_vector"))
    return index.join(vec_words, "word", "left") \
        .select("word", "word_id", "n", F.coalesce("has_vector", F.lit(False)).alias("has_vector"))


def embedding_matrix_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token id 0..max+1 with its pretrained vector; 0 pads, max+1 is unknown; zeros where none."""
    index = word_index_fit(spark, data_dir).where(F.col("word_id") < NUM_WORDS).select("word", "word_id")
    vectors = word_vector_parse(spark, data_dir)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), EMBEDDING_DIM)
    words = index.join(vectors, "word", "left") \
        .select(F.col("word_id").alias("token_id"), "word", F.coalesce("vector", zeros).alias("vector"))
    top = index.agg(F.coalesce(F.max("word_id"), F.lit(0)).alias("__max"))
    specials = top.select(F.explode(F.array(F.lit(0), F.col("__max") + 1)).alias("token_id"),
                          F.lit(None).cast("string").alias("word"), zeros.alias("vector"))
    return words.unionByName(specials).select(F.col("token_id").cast("int"), "word", "vector")


EXPORT_CODE_COLUMNS = ["region", "city", "parent_category_name", "category_name", "user_type"]


def token_sequence_export(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH,
                          out_path: str | None = None) -> DataFrame:
    """Per listing: 100 padded word ids, category codes and label, stored in shards for sequence-model training."""
    docs = text_listings(spark, data_dir, (*EXPORT_CODE_COLUMNS, "deal_probability"))
    filled = docs.withColumns({c: fill_missing(c) for c in EXPORT_CODE_COLUMNS})
    codes = fit_label_codes(filled, EXPORT_CODE_COLUMNS)
    coded = apply_label_codes(filled, codes, {c: f"__c_{c}" for c in EXPORT_CODE_COLUMNS})
    seqs = to_sequences(docs, fit_word_index(docs))
    export = coded.join(seqs, KEY).select(
        *KEY, pad_right(F.col("ids"), length).alias("tokens"),
        F.array(*[F.col(f"__c_{c}") for c in EXPORT_CODE_COLUMNS]).alias("codes"),
        F.col("deal_probability").alias("label"))
    out_path = out_path or output_path(spark, "token_export")
    write_token_export(export, out_path)
    return spark.read.parquet(out_path)


def write_token_export(export: DataFrame, path: str, shards: int = 64) -> None:
    """Write the export in ``shards`` files hashed by listing key, so readers can split work evenly."""
    export.repartition(shards, *KEY).write.mode("overwrite").parquet(path)


_L = "(SELECT DISTINCT ON (split, item_id) * FROM ads)"
_WORDS_SQL = (f"list_filter(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(description, '')), "
              f"'{X.INDEX_SEPARATORS}'), lambda x: length(x) > 0)")
_INDEX_CTE = f"""
w AS (SELECT split, item_id, {_WORDS_SQL} ws FROM {_L}),
ix AS (SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) word_id, n
       FROM (SELECT word, count(*) n FROM (SELECT unnest(ws) word FROM w) GROUP BY word))
"""
WORD_INDEX_SQL = f"WITH {_INDEX_CTE} SELECT word, word_id, n FROM ix"

_SEQ_CTE = _INDEX_CTE + """,
p AS (SELECT split, item_id, unnest(ws) word, generate_subscripts(ws, 1) pos FROM w),
s AS (SELECT split, item_id, list(word_id ORDER BY pos) ids FROM p JOIN ix USING (word) WHERE word_id < 200000 GROUP BY ALL),
q AS (SELECT split, item_id, coalesce(ids, []::INTEGER[]) ids FROM w LEFT JOIN s USING (split, item_id))
"""
TEXT_TO_SEQUENCES_SQL = f"WITH {_SEQ_CTE} SELECT split, item_id, ids FROM q"
PAD_SEQUENCES_SQL = f"""WITH {_SEQ_CTE}
SELECT split, item_id, list_concat(ids[1:100], list_transform(range(greatest(100 - len(ids), 0)), lambda x: 0::INTEGER)) padded FROM q"""

_VECTOR_CTE = f"""
vl AS (SELECT row_number() OVER () pos, string_split(regexp_replace(line, '{X.WHITE_SPACE_RUN}$', ''), ' ') p FROM word_vector_lines),
vv AS (SELECT pos, p[1] word, list_transform(p[2:301], lambda v: TRY_CAST(v AS FLOAT)) vector FROM vl
       WHERE len(p) = 301 AND length(p[1]) > 0),
vec AS (SELECT word, arg_min(vector, pos) vector FROM vv WHERE list_bool_and(list_transform(vector, lambda v: v IS NOT NULL)) GROUP BY word)
"""
WORD_VECTOR_PARSE_SQL = f"WITH {_VECTOR_CTE} SELECT word, vector FROM vec"

EMBEDDING_COVERAGE_SQL = f"""WITH {_INDEX_CTE}, {_VECTOR_CTE}
SELECT word, word_id, n, word IN (SELECT word FROM vec) has_vector FROM ix WHERE word_id < 200000"""

EMBEDDING_MATRIX_SQL = f"""WITH {_INDEX_CTE}, {_VECTOR_CTE},
k AS (SELECT word, word_id FROM ix WHERE word_id < 200000),
z AS (SELECT list_transform(range(300), lambda x: 0.0::FLOAT) zeros)
SELECT word_id token_id, word, coalesce(vector, (SELECT zeros FROM z)) vector FROM k LEFT JOIN vec USING (word)
UNION ALL SELECT 0, NULL, (SELECT zeros FROM z)
UNION ALL SELECT CAST(coalesce((SELECT max(word_id) FROM k), 0) + 1 AS INTEGER), NULL, (SELECT zeros FROM z)"""

TOKEN_EXPORT_SQL = f"""WITH {_SEQ_CTE},
l AS (SELECT split, item_id, deal_probability, """ + ", ".join(
    f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'missing')) - 1 AS INTEGER) c_{c}" for c in EXPORT_CODE_COLUMNS) + f""" FROM {_L})
SELECT split, item_id, list_concat(ids[1:100], list_transform(range(greatest(100 - len(ids), 0)), lambda x: 0::INTEGER)) tokens,
  [{", ".join(f"c_{c}" for c in EXPORT_CODE_COLUMNS)}] codes, deal_probability label
FROM q JOIN l USING (split, item_id)"""
