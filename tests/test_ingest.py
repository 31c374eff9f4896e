import os
import tempfile

from dealcraft.sources import ingest
from tests.oracle import assert_matches


def test_ingest_matches_sql_and_reruns(spark, sf_small):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    first = ingest.listing_ingest(spark, sf_small, out)
    assert_matches(first, ingest.LISTING_INGEST_SQL, sf_small)
    n_first = first.count()
    again = ingest.listing_ingest(spark, sf_small, out)
    assert again.count() == n_first
    assert os.path.isdir(os.path.join(out, "listings", "split=train"))


def test_quarantine_reasons(spark):
    # Made-up rows, several of them deliberately invalid.
    rows = [("1", "train", "2017-03-01", 0.5), ("2", "test", "2017-03-01", 0.5), ("3", "train", "2017-03-01", 1.5),
            ("4", "other", "2017-03-01", None), (None, "train", "2017-03-01", None), ("1", "train", "2017-03-01", 0.5)]
    df = spark.createDataFrame(rows, "item_id string, split string, d string, deal_probability double") \
        .selectExpr("item_id", "split", "cast(d as date) activation_date", "deal_probability")
    for c in ingest.INGEST_COLUMNS:
        if c not in df.columns:
            df = df.selectExpr("*", f"cast(null as {'double' if c in ('price', 'item_seq_number', 'image_top_1') else 'string'}) {c}")
    valid, rejected = ingest.validate(df)
    assert [r.item_id for r in valid.collect()] == ["1"]
    reasons = {r.item_id: r.reason for r in rejected.collect()}
    assert reasons == {"2": "label outside train", "3": "label outside [0, 1]", "4": "unknown split", None: "item_id is null"}
