"""The corpus pipeline on stored documents."""

import pytest

import corpus_pipeline
from dealcraft.llm.storage import stored


def test_stages_keep_the_columns_and_only_remove(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stored(stage(spark, docs, sf_tiny), "test")
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert set(after) <= before and len(set(after)) == len(after), name
        assert docs.columns == columns or name == "source mixing"
    assert docs.columns == [*[c for c in docs.columns if c != "copies"], "copies"] and docs.count() > 50


def test_documents_without_a_number_stay_in_the_mix(spark):
    rows = [(i if i < 20 else None, f"text {i} of some words", "a" if i < 20 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").where("source = 'b'").collect()
    assert mixed and all(r.doc_id is None for r in mixed) and len({r.text for r in mixed}) == len(mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_leave_further_columns_alone(spark, sf_tiny, name, stage):
    further = ("score", "predicted", "n_lines", "n_dropped", "_doc", "_key", "_lines", "keep", "key", "size", "group_id", "others")
    texts = [None, "", " \n", *[" ".join(f"w{i}x{k % (9 + i)}" for k in range(80)) + "." for i in range(12)]]
    rows = [(i, t, "s", *[f"{c}{i}" for c in further]) for i, t in enumerate(texts)]
    schema = ", ".join(f"{c} string" for c in further)
    docs = spark.createDataFrame([*rows, rows[5], (None, texts[6], *rows[6][2:])], f"doc_id long, text string, source string, {schema}")
    result = stage(spark, docs, sf_tiny)
    assert [c for c in result.columns if c != "copies"] == docs.columns
    found = result.collect()
    assert all(r[c] == f"{c}{6 if r.doc_id is None else r.doc_id}" for r in found for c in further)
    if name == "near-duplicate removal":
        assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(len(texts)))
    assert stage(spark, docs.limit(0), sf_tiny).count() == 0
