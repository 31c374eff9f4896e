import pytest
from pyspark.sql import functions as F

from dealcraft.plans import sequences as sq
from tests.oracle import assert_matches

CASES = [
    (sq.word_index_fit, sq.WORD_INDEX_SQL),
    (sq.text_to_sequences, sq.TEXT_TO_SEQUENCES_SQL),
    (sq.pad_sequences, sq.PAD_SEQUENCES_SQL),
    (sq.word_vector_parse, sq.WORD_VECTOR_PARSE_SQL),
    (sq.embedding_coverage, sq.EMBEDDING_COVERAGE_SQL),
    (sq.embedding_matrix_build, sq.EMBEDDING_MATRIX_SQL),
    (sq.token_sequence_export, sq.TOKEN_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sequence_job_matches_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sql, sf_small, digits=7)


def test_pad_right_worked_case(spark):
    df = spark.createDataFrame([([5, 2],), ([],), ([1, 2, 3, 4, 5],)], "ids array<int>")
    out = [r.p for r in df.select(sq.pad_right(F.col("ids"), 4).alias("p")).collect()]
    assert out == [[5, 2, 0, 0], [0, 0, 0, 0], [1, 2, 3, 4]]
