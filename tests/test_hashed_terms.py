"""Hashed description terms against unhashed counts in plain Python."""

import math
from collections import Counter

from pyspark.sql import functions as F

from dealcraft.functions import text as X
from dealcraft.plans.text import hashed_description_terms
from dealcraft.sources.tables import listings


def test_hashed_terms_follow_plain_counts(spark, sf_tiny):
    text = F.concat(X.text_or_empty("title"), F.lit(" "), X.text_or_empty("description"))
    rows = (listings(spark, sf_tiny, ["title", "description"]).where("split IN ('train', 'test')")
            .select("split", "item_id", X.normalize_text(X.clean_title(text)).alias("text")).collect())
    counts = {}
    for r in rows:
        words = [w for w in r.text.split(" ") if w]
        counts[r.split, r.item_id] = Counter(words) + Counter(map(" ".join, zip(words, words[1:])))
    docs = Counter(t for (split, _), terms in counts.items() if split == "train" for t in terms)
    expected = Counter()
    for key, terms in counts.items():
        length = math.sqrt(sum(n * n for n in terms.values()))
        expected.update((*key, round(n / length, 9)) for t, n in terms.items() if docs[t] > 3)
    found = Counter((r.split, r.item_id, round(r.value, 9)) for r in hashed_description_terms(spark, sf_tiny).collect())
    assert sum(found.values()) > 100
    assert sum(((found - expected) + (expected - found)).values()) <= sum(expected.values()) / 1000
