"""Text jobs: statistics, cleaning, n-gram counts, vocabularies and TF-IDF weights.

Listings are de-duplicated by (split, item_id), which hash-partitions them by
that key; per-document work (term counts, norms) then needs no further
shuffle, and only corpus-wide statistics (document frequencies, vocabulary)
aggregate by term, partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcraft.functions import text as X
from dealcraft.session import cut_lineage
from dealcraft.sources.tables import listings
from dealcraft.operators.scalar import with_scalars

KEY = ["split", "item_id"]


def text_statistics(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Word, character, case, punctuation, digit and stop-word counts and ratios of one text column.

    Output columns are named ``prefix`` + statistic; the text column itself is
    dropped and every other column of ``df`` is carried through, so several
    text columns can be summarised in one narrow pass.
    """
    t = X.text_or_empty(col)
    w = X.words(t)
    stop = X.stop_word_array()
    carried = [c for c in df.columns if c not in (*KEY, col)]
    base = df.select(*KEY, *carried, t.alias("__t"), w.alias("__w"))
    t, w = F.col("__t"), F.col("__w")
    counts = base.select(
        *KEY, *carried,
        F.length(t).cast("long").alias(f"{prefix}n_chars"),
        F.size(w).cast("long").alias(f"{prefix}n_words"),
        F.size(F.array_distinct(F.transform(w, F.lower))).cast("long").alias(f"{prefix}n_unique_words"),
        F.size(F.filter(w, X.is_title_word)).cast("long").alias(f"{prefix}n_title_words"),
        F.size(F.filter(w, lambda x: x.rlike(X.UPPER) & ~x.rlike(X.LOWER_OR_TITLE))).cast("long")
        .alias(f"{prefix}n_upper_words"),
        F.size(F.filter(w, lambda x: F.array_contains(stop, F.lower(x)))).cast("long").alias(f"{prefix}n_stopwords"),
        X.count_matches(t, X.ASCII_PUNCT).alias(f"{prefix}n_punct"),
        X.count_matches(t, X.UPPER).alias(f"{prefix}n_capitals"),
        X.count_matches(t, r"\p{Nd}").alias(f"{prefix}n_digits"))
    n_chars, n_words = F.col(f"{prefix}n_chars"), F.col(f"{prefix}n_words")
    return counts.withColumns({
        f"{prefix}chars_per_word": n_chars / (n_words + 1),
        f"{prefix}unique_ratio": F.col(f"{prefix}n_unique_words") / (n_words + 1),
        f"{prefix}punct_per_char": F.col(f"{prefix}n_punct") / (n_chars + 1),
        f"{prefix}digits_per_char": F.col(f"{prefix}n_digits") / (n_chars + 1),
    })


def listing_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of title and description side by side, with word density and their length ratio.

    Besides the per-column statistics of ``text_statistics`` (prefixed
    ``title_`` and ``description_``): punctuation and stop words per word, capitals per
    character, ``<col>_density`` = 10 * words / characters (0 for empty
    text), and ``title_description_ratio`` = title characters / (description
    characters + 1).  One narrow pass, no shuffle beyond the listing dedup.
    """
    return both_text_statistics(listings(spark, data_dir, ["title", "description"]))


def both_text_statistics(rows: DataFrame) -> DataFrame:
    """The columns of ``listing_text_statistics`` for the title and description of ``rows``."""
    stats = text_statistics(text_statistics(rows.select(*KEY, "title", "description"), "title", "title_"), "description", "description_")
    extra = {}
    for p in ("title_", "description_"):
        n_chars, n_words = F.col(f"{p}n_chars"), F.col(f"{p}n_words")
        extra[f"{p}punct_per_word"] = F.col(f"{p}n_punct") / (n_words + 1)
        extra[f"{p}stopwords_per_word"] = F.col(f"{p}n_stopwords") / (n_words + 1)
        extra[f"{p}capitals_per_char"] = F.col(f"{p}n_capitals") / (n_chars + 1)
        extra[f"{p}density"] = F.when(n_chars > 0, 10.0 * n_words / n_chars).otherwise(F.lit(0.0))
    extra["title_description_ratio"] = F.col("title_n_chars") / (F.col("description_n_chars") + 1)
    out = stats.withColumns(extra)
    ordered = [c for p in ("title_", "description_") for c in out.columns
               if c.startswith(p) and c != "title_description_ratio"]
    return out.select(*KEY, *ordered, "title_description_ratio")


def text_statistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing statistics of the description."""
    return text_statistics(listings(spark, data_dir, ["description"]), "description")


def clean_title_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, lower-cased titles."""
    base = listings(spark, data_dir, ["title"])
    return base.select(*KEY, X.clean_title(F.col("title")).alias("clean_title"))


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions without punctuation, one-character words and stop words."""
    base = listings(spark, data_dir, ["description"])
    return base.select(*KEY, X.normalize_text(X.text_or_empty("description")).alias("norm_text"))


def unique_word_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 * distinct words / words of the description; empty descriptions get the mean."""
    base = listings(spark, data_dir, ["description"])
    w = X.words(X.text_or_empty("description"))
    pct = base.select(*KEY, F.when(F.size(w) > 0, 100.0 * F.size(F.array_distinct(w)) / F.size(w)).alias("unique_pct"))
    fill = pct.agg(F.avg("unique_pct").alias("__fill"))
    return with_scalars(pct, fill).select(*KEY, F.coalesce("unique_pct", "__fill").alias("unique_pct"))


# ---------------------------------------------------------------- n-grams and vocabularies

def document_terms(docs: DataFrame, terms) -> DataFrame:
    """(split, item_id, term, tf) from a column expression yielding each document's term list.

    ``docs`` has one row per document, so its terms are counted within the row: sorted, equal
    ones stand together, and the next start tells how many there are.  Nothing is grouped by document.
    """
    listed = docs.select(*KEY, F.sort_array(terms).alias("__terms"))
    n = F.size("__terms")
    starts = F.when(n > 0, F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (F.get("__terms", i - 1) != F.get("__terms", i - 2))))
    runs = F.transform("__starts", lambda i, k: F.struct(
        F.get("__terms", i - 1).alias("term"),
        (F.coalesce(F.get("__starts", k + 1), n + 1) - i).cast("long").alias("tf")))
    return listed.withColumn("__starts", starts).select(*KEY, F.inline(runs))


def stopword_filtered_terms(c) -> F.Column:
    stop = X.stop_word_array()
    toks = F.filter(X.tokens(c, 2), lambda w: ~F.array_contains(stop, w))
    return X.with_bigrams(toks)


def description_ngram_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing counts of description 1- and 2-grams (tokens of 2+ characters, stop words removed)."""
    base = listings(spark, data_dir, ["description"])
    return document_terms(base, stopword_filtered_terms(X.text_or_empty("description")))


def corpus_counts(tf: DataFrame) -> DataFrame:
    """Per term: total occurrences ``n`` and containing documents ``n_docs``."""
    return tf.groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("n_docs"))


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus counts of description unigrams and bigrams after stop-word removal."""
    return corpus_counts(description_ngram_tf(spark, data_dir))


def top_terms(counts: DataFrame, max_features: int) -> DataFrame:
    """The ``max_features`` terms of highest ``n`` (ties by term), numbered in code-point order.

    The kept table is bounded by ``max_features``, so numbering it with one
    ordered window and broadcasting it later are both bounded.
    """
    kept = counts.orderBy(F.col("n").desc(), F.col("term")).limit(max_features)
    return kept.withColumn("term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def ngram_vocabulary(spark: SparkSession, data_dir: str, max_features: int = 17000) -> DataFrame:
    """The most frequent description terms, numbered in code-point order."""
    vocab = top_terms(word_ngram_counts(spark, data_dir), max_features)
    return vocab.select("term", "term_index", "n")


def scaled_to_unit_length(rows: DataFrame, value: str) -> DataFrame:
    """``value`` divided by the Euclidean length of its document's values.

    One length for each document is joined back: sorting all terms by document would spill.
    """
    lengths = rows.groupBy(*KEY).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("__length")).hint("shuffle_hash")
    return rows.join(lengths, KEY).withColumn(value, F.col(value) / F.col("__length")).drop("__length")


def tfidf_weights(tf: DataFrame, docs: DataFrame, max_features: int | None, vocab: DataFrame | None = None) -> DataFrame:
    """(1 + ln tf)(1 + ln(N / df)) over the ``max_features`` most frequent terms, rows scaled to unit length.

    ``docs`` holds one row per document (N counts empty documents too);
    ``max_features=None`` keeps every term.  ``vocab`` is the result of ``top_terms`` for
    ``max_features``, where a caller has it already.
    """
    if max_features is None:
        # Every term is kept: the vocabulary grows with the corpus, so it is joined, not broadcast.
        vocab = corpus_counts(tf).select("term", "n_docs")
    else:
        # Used for the weights and for their lengths; counted once.
        vocab = cut_lineage(top_terms(corpus_counts(tf), max_features)) if vocab is None else vocab
        vocab = F.broadcast(vocab.select("term", "n_docs"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("__N"))
    weighted = (with_scalars(tf.join(vocab, "term"), n_docs)
                .withColumn("weight", (1 + F.log("tf")) * (1 + F.log(F.col("__N") / F.col("n_docs")))))
    if max_features is None:  # the terms have to be moved back to their documents anyway
        length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*KEY)))
        return weighted.select(*KEY, "term", (F.col("weight") / length).alias("weight"))
    return scaled_to_unit_length(weighted, "weight").select(*KEY, "term", "weight")


def description_word_terms(docs: DataFrame) -> DataFrame:
    """Per-listing counts of description word 1- and 2-grams (tokens of 1+ characters, no stop-word removal)."""
    return document_terms(docs, X.with_bigrams(X.tokens(X.text_or_empty("description"), 1)))


def all_documents(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return listings(spark, data_dir, [col])


def word_tfidf_description(spark: SparkSession, data_dir: str, max_features: int = 17000) -> DataFrame:
    """Word 1- and 2-gram TF-IDF weights of descriptions over the most frequent terms."""
    docs = all_documents(spark, data_dir, "description")
    return tfidf_weights(description_word_terms(docs), docs, max_features)


def title_char_terms(docs: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.lower(X.text_or_empty("title")), X.WHITE_SPACE_RUN, " ")
    return document_terms(docs, X.char_ngrams(text, 2, 4))


def char_tfidf_title(spark: SparkSession, data_dir: str, max_features: int = 30000) -> DataFrame:
    """Character 2- to 4-gram TF-IDF weights of titles over the most frequent terms."""
    docs = all_documents(spark, data_dir, "title")
    return tfidf_weights(title_char_terms(docs), docs, max_features)


def rare_term_pruning(spark: SparkSession, data_dir: str, min_train_docs: int = 4) -> DataFrame:
    """Description terms present in at least ``min_train_docs`` train listings, renumbered densely."""
    from dealcraft.operators.ranking import dense_codes
    tf = description_word_terms(all_documents(spark, data_dir, "description"))
    kept = tf.where(F.col("split") == "train").groupBy("term").agg(F.count(F.lit(1)).alias("__df")) \
        .where(F.col("__df") >= min_train_docs).select(F.lit(0).alias("__g"), "term")
    index = dense_codes(kept, ["__g"], "term", "term_index").select("term", F.col("term_index").cast("int"))
    return tf.join(index, "term").select(*KEY, "term_index", F.col("tf").cast("long"))


DENSE_STACK_COLUMNS = ["price", "item_seq_number", "image_top_1"]


def sparse_feature_stack(spark: SparkSession, data_dir: str, word_features: int = 17000,
                         char_features: int = 30000) -> DataFrame:
    """Dense columns, description word TF-IDF and title character TF-IDF in one indexed space."""
    base = listings(spark, data_dir, [*DENSE_STACK_COLUMNS, "description", "title"])
    dense = base.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(i).alias("index"), F.lit(c).alias("name"), F.col(c).alias("value"))
        for i, c in enumerate(DENSE_STACK_COLUMNS)]))).where(F.col("value").isNotNull() & (F.col("value") != 0))
    offset = len(DENSE_STACK_COLUMNS)
    blocks = [dense]
    for prefix, terms, k in (("desc:", description_word_terms(base), word_features),
                             ("title:", title_char_terms(base), char_features)):
        vocab = cut_lineage(top_terms(corpus_counts(terms), k))
        size = vocab.agg(F.count(F.lit(1)).alias("__size"))
        weights = tfidf_weights(terms, base, k, vocab).join(F.broadcast(vocab.select("term", "term_index")), "term")
        blocks.append(weights.select(*KEY, (F.col("term_index") + F.lit(offset)).cast("int").alias("index"),
                                     F.concat(F.lit(prefix), F.col("term")).alias("name"),
                                     F.col("weight").alias("value")))
        offset = offset + size.first()["__size"]  # vocabulary size: one number to the driver
    return blocks[0].unionByName(blocks[1]).unionByName(blocks[2])


# ---------------------------------------------------------------- hashed n-grams

def hashed_ngram_features(spark: SparkSession, data_dir: str, bits: int = 29,
                          unigram_weight: float = 1.5, bigram_weight: float = 1.0) -> DataFrame:
    """Binary hashed 1- and 2-gram indicators of normalised titles; bigrams weigh less.

    Each distinct term present in a title contributes its weight once to the
    bucket ``xxhash64(term) mod 2**bits``; colliding terms add up.
    """
    base = listings(spark, data_dir, ["title"])
    words = F.filter(F.split(X.normalize_text(X.text_or_empty("title")), " "), lambda w: F.length(w) > 0)
    n = F.size(words)
    bigrams = F.when(n >= 2, F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1),
                                        lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(F.array().cast("array<string>"))
    terms = F.concat(
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("term"), F.lit(unigram_weight).alias("w"))),
        F.transform(F.array_distinct(bigrams), lambda w: F.struct(w.alias("term"), F.lit(bigram_weight).alias("w"))))
    exploded = base.select(*KEY, F.inline(terms))
    bucket = F.pmod(F.xxhash64("term"), F.lit(1 << bits)).cast("long")
    return exploded.groupBy(*KEY, bucket.alias("bucket")).agg(F.sum("w").alias("value"))


def hashed_description_terms(spark: SparkSession, data_dir: str, bits: int = 28, min_train_docs: int = 4) -> DataFrame:
    """Hashed 1- and 2-gram counts of title and description of train and test listings.

    A listing's counts are divided by their Euclidean length; then buckets found in fewer than
    ``min_train_docs`` train listings are dropped, without scaling again.
    """
    base = listings(spark, data_dir, ["title", "description"]).where(F.col("split").isin("train", "test"))
    text = F.concat(X.text_or_empty("title"), F.lit(" "), X.text_or_empty("description"))
    words = F.filter(F.split(X.normalize_text(X.clean_title(text)), " "), lambda w: F.length(w) > 0)
    buckets = F.transform(X.with_bigrams(words), lambda w: F.pmod(F.xxhash64(w), F.lit(1 << bits)).cast("long"))
    counts = document_terms(base, buckets).select(*KEY, F.col("term").alias("bucket"), F.col("tf").cast("double").alias("value"))
    scaled = scaled_to_unit_length(counts, "value")
    common = (counts.where(F.col("split") == "train").groupBy("bucket").agg(F.count(F.lit(1)).alias("docs"))
              .where(F.col("docs") >= min_train_docs).select("bucket"))
    return scaled.join(common, "bucket", "left_semi").select(*KEY, "bucket", "value")


# ---------------------------------------------------------------- DuckDB statements for the checks

_L = "(SELECT DISTINCT ON (split, item_id) * FROM ads)"
_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in X.RUSSIAN_STOP_WORDS) + "]"


def _bigrams_sql(toks: str) -> str:
    return f"list_concat({toks}, list_transform(range(1, len({toks})), lambda i: {toks}[i] || ' ' || {toks}[i + 1]))"


def _text_statistics_sql(col: str, prefix: str) -> str:
    """DuckDB statement of ``text_statistics`` for one column of the distinct listings."""
    return f"""
WITH l AS (SELECT split, item_id, coalesce({col}, '') t FROM {_L}),
w AS (SELECT *, regexp_extract_all(t, '{X.WORD_PATTERN}') w FROM l),
c AS (SELECT split, item_id, length(t)::BIGINT n_chars, len(w)::BIGINT n_words,
  len(list_distinct(list_transform(w, lambda x: lower(x))))::BIGINT n_unique_words,
  len(list_filter(w, lambda x: regexp_matches(x, '{X.CAPITAL}') AND NOT regexp_matches(x, '{X.LOWER_START}')
    AND NOT regexp_matches(x, '{X.LATE_CAPITAL}')))::BIGINT n_title_words,
  len(list_filter(w, lambda x: regexp_matches(x, '{X.UPPER}') AND NOT regexp_matches(x, '{X.LOWER_OR_TITLE}')))::BIGINT n_upper_words,
  len(list_filter(w, lambda x: list_contains({_STOP_LIST}, lower(x))))::BIGINT n_stopwords,
  len(regexp_extract_all(t, '{X.ASCII_PUNCT}'))::BIGINT n_punct,
  len(regexp_extract_all(t, '{X.UPPER}'))::BIGINT n_capitals,
  len(regexp_extract_all(t, '\\p{{Nd}}'))::BIGINT n_digits FROM w)
SELECT split, item_id, n_chars {prefix}n_chars, n_words {prefix}n_words, n_unique_words {prefix}n_unique_words,
  n_title_words {prefix}n_title_words, n_upper_words {prefix}n_upper_words, n_stopwords {prefix}n_stopwords,
  n_punct {prefix}n_punct, n_capitals {prefix}n_capitals, n_digits {prefix}n_digits,
  n_chars / (n_words + 1) {prefix}chars_per_word, n_unique_words / (n_words + 1) {prefix}unique_ratio,
  n_punct / (n_chars + 1) {prefix}punct_per_char, n_digits / (n_chars + 1) {prefix}digits_per_char,
  n_punct / (n_words + 1) {prefix}punct_per_word, n_stopwords / (n_words + 1) {prefix}stopwords_per_word, n_capitals / (n_chars + 1) {prefix}capitals_per_char,
  CASE WHEN n_chars > 0 THEN 10.0 * n_words / n_chars ELSE 0.0 END {prefix}density FROM c
"""


_DESCRIPTION_STATISTICS_SQL = _text_statistics_sql("description", "")
TEXT_STATISTICS_SQL = f"""
SELECT split, item_id, n_chars, n_words, n_unique_words, n_title_words, n_upper_words, n_stopwords, n_punct,
  n_capitals, n_digits, chars_per_word, unique_ratio, punct_per_char, digits_per_char
FROM ({_DESCRIPTION_STATISTICS_SQL})
"""

LISTING_TEXT_STATISTICS_SQL = f"""
SELECT *, t.title_n_chars / (d.description_n_chars + 1) title_description_ratio
FROM ({_text_statistics_sql("title", "title_")}) t
JOIN ({_text_statistics_sql("description", "description_")}) d USING (split, item_id)
"""

CLEAN_TITLE_SQL = f"""
SELECT split, item_id, CASE WHEN title IS NULL THEN 'name error'
  ELSE trim(regexp_replace(translate(lower(title), '{X.TITLE_SYMBOLS}', ''), '{X.WHITE_SPACE_RUN}', ' ', 'g')) END clean_title
FROM {_L}
"""

NORMALIZE_DESCRIPTION_SQL = f"""
SELECT split, item_id, array_to_string(list_filter(string_split(regexp_replace(lower(coalesce(description, '')),
  '{X.ASCII_PUNCT}', ' ', 'g'), ' '), lambda x: length(x) > 1 AND NOT list_contains({_STOP_LIST}, x)), ' ') norm_text
FROM {_L}
"""

UNIQUE_WORD_PERCENT_SQL = f"""
WITH w AS (SELECT split, item_id, regexp_extract_all(coalesce(description, ''), '{X.WORD_PATTERN}') w FROM {_L}),
p AS (SELECT split, item_id, CASE WHEN len(w) > 0 THEN 100.0 * len(list_distinct(w)) / len(w) END u FROM w)
SELECT split, item_id, coalesce(u, (SELECT avg(u) FROM p)) unique_pct FROM p
"""

_NGRAM_TERMS_SQL = f"""
tk AS (SELECT split, item_id, list_filter(regexp_extract_all(lower(coalesce(description, '')), '{X.TOKEN_CHARS}{{2,}}'),
          lambda x: NOT list_contains({_STOP_LIST}, x)) tk FROM {_L}),
tm AS (SELECT split, item_id, unnest({_bigrams_sql('tk')}) term FROM tk),
cnt AS (SELECT term, count(*) n, count(DISTINCT (split, item_id)) n_docs FROM tm GROUP BY term)
"""

WORD_NGRAM_COUNTS_SQL = f"WITH {_NGRAM_TERMS_SQL} SELECT term, n, n_docs FROM cnt"

NGRAM_VOCABULARY_SQL = f"""
WITH {_NGRAM_TERMS_SQL},
k AS (SELECT term, n FROM cnt ORDER BY n DESC, term LIMIT 17000)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) term_index, n FROM k
"""


def _tfidf_sql(terms_expr: str, source_col: str, max_features: int) -> str:
    return f"""
d AS (SELECT split, item_id, {terms_expr} terms FROM (SELECT split, item_id, coalesce({source_col}, '') t FROM {_L})),
tf AS (SELECT split, item_id, term, count(*) tf FROM (SELECT split, item_id, unnest(terms) term FROM d) GROUP BY ALL),
st AS (SELECT term, sum(tf) n, count(*) df FROM tf GROUP BY term),
v AS (SELECT term, df FROM st ORDER BY n DESC, term LIMIT {max_features}),
w0 AS (SELECT split, item_id, term, (1 + ln(tf)) * (1 + ln((SELECT count(*) FROM d) / df)) w FROM tf JOIN v USING (term)),
w AS (SELECT split, item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY split, item_id)) weight FROM w0)
"""


_WORD_TERMS = _bigrams_sql(f"regexp_extract_all(lower(t), '{X.TOKEN_CHARS}{{1,}}')")


def _char_terms() -> str:
    t = f"regexp_replace(lower(t), '{X.WHITE_SPACE_RUN}', ' ', 'g')"
    parts = [f"list_transform(range(1, length({t}) - {k} + 2), lambda i: substring({t}, i, {k}))" for k in (2, 3, 4)]
    return f"list_concat({parts[0]}, list_concat({parts[1]}, {parts[2]}))"


WORD_TFIDF_SQL = "WITH " + _tfidf_sql(_WORD_TERMS, "description", 17000) + "SELECT split, item_id, term, weight FROM w"
CHAR_TFIDF_SQL = "WITH " + _tfidf_sql(_char_terms(), "title", 30000) + "SELECT split, item_id, term, weight FROM w"

RARE_TERM_PRUNING_SQL = f"""
WITH d AS (SELECT split, item_id, {_WORD_TERMS} terms FROM (SELECT split, item_id, coalesce(description, '') t FROM {_L})),
tf AS (SELECT split, item_id, term, count(*) tf FROM (SELECT split, item_id, unnest(terms) term FROM d) GROUP BY ALL),
k AS (SELECT term FROM tf WHERE split = 'train' GROUP BY term HAVING count(*) > 3),
ix AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) term_index FROM k)
SELECT split, item_id, term_index, tf FROM tf JOIN ix USING (term)
"""
