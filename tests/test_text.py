import pytest
from pyspark.sql import functions as F

from dealcraft.functions import text as X
from dealcraft.plans import text as tx
from tests.oracle import assert_matches

CASES = [
    (tx.text_statistics_features, tx.TEXT_STATISTICS_SQL),
    (tx.listing_text_statistics, tx.LISTING_TEXT_STATISTICS_SQL),
    (tx.clean_title_text, tx.CLEAN_TITLE_SQL),
    (tx.normalize_description, tx.NORMALIZE_DESCRIPTION_SQL),
    (tx.unique_word_percent, tx.UNIQUE_WORD_PERCENT_SQL),
    (tx.word_ngram_counts, tx.WORD_NGRAM_COUNTS_SQL),
    (tx.ngram_vocabulary, tx.NGRAM_VOCABULARY_SQL),
    (tx.word_tfidf_description, tx.WORD_TFIDF_SQL),
    (tx.char_tfidf_title, tx.CHAR_TFIDF_SQL),
    (tx.rare_term_pruning, tx.RARE_TERM_PRUNING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_job_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sql, sf_small, digits=8)


def test_worked_text_statistics(spark):
    # Made-up listing text for the test.
    df = spark.createDataFrame([("train", "a", "Продам iPhone 7 и ЧЕХОЛ!")], "split string, item_id string, description string")
    r = tx.text_statistics(df, "description").first()
    assert (r.n_chars, r.n_words, r.n_unique_words, r.n_title_words, r.n_upper_words, r.n_stopwords, r.n_punct) == \
        (24, 5, 5, 1, 1, 1, 1)
    assert (r.n_capitals, r.n_digits) == (7, 1)
    assert r.chars_per_word == 4.0


def test_clean_title_is_idempotent(spark):
    # Made-up titles, including a no-break space and symbols.
    df = spark.createDataFrame([(" «Диван»  УГЛОВОЙ!! ",), (None,), ("a_b  c",)], "t string")
    once = df.select(X.clean_title(F.col("t")).alias("c"))
    twice = once.select(X.clean_title(F.col("c")).alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()] == ["диван угловой", "name error", "ab c"]


def test_tfidf_worked_case(spark):
    docs = spark.createDataFrame([("train", "1", "aa aa bb"), ("train", "2", "aa cc")],
                                 "split string, item_id string, description string")
    tf = tx.document_terms(docs, X.tokens(X.text_or_empty("description"), 1))
    w = {(r.item_id, r.term): r.weight for r in tx.tfidf_weights(tf, docs, 100).collect()}
    assert w[("1", "aa")] == pytest.approx(0.707107, abs=1e-6)
    assert w[("1", "bb")] == pytest.approx(0.707107, abs=1e-6)
    assert w[("2", "aa")] == pytest.approx(0.508542, abs=1e-6)
    assert w[("2", "cc")] == pytest.approx(0.861037, abs=1e-6)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_within_the_row(spark):
    docs = spark.createDataFrame([("train", "1", ["b", "a", "b", "b"]), ("train", "2", []), ("test", "1", ["a"]), ("test", "3", None)],
                                 "split string, item_id string, t array<string>")
    tf = tx.document_terms(docs, F.col("t"))
    assert sorted(map(tuple, tf.collect())) == [("test", "1", "a", 1), ("train", "1", "a", 1), ("train", "1", "b", 3)]
    assert "Aggregate" not in _plan(tf) and "Sort " not in _plan(tf)


def test_text_is_cut_up_once(spark):
    docs = spark.createDataFrame([("aa bb cc",), ("",), (None,)], "t string")
    words = docs.select(X.with_bigrams(X.tokens(F.col("t"))).alias("w"))
    assert [r.w for r in words.collect()] == [["aa", "bb", "cc", "aa bb", "bb cc"], [], None]
    assert _plan(words).count("regexp_extract_all") == 1
    grams = docs.select(X.char_ngrams(F.lower("t"), 7, 8).alias("g"))
    assert [r.g for r in grams.collect()] == [["aa bb c", "a bb cc", "aa bb cc"], [], []]
    assert _plan(grams).count("lower(") == 1


def test_weights_are_scaled_without_sorting_terms(spark):
    docs = spark.createDataFrame([("train", "1", "aa aa bb"), ("train", "2", "aa cc")], "split string, item_id string, description string")
    tf = tx.document_terms(docs, X.tokens(F.col("description")))
    assert "Window" not in _plan(tx.tfidf_weights(tf, docs, 100))


def test_hashed_terms_need_no_window(spark, sf_tiny):
    assert "Window" not in _plan(tx.hashed_description_terms(spark, sf_tiny))
