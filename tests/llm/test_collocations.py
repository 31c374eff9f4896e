"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dealcraft.llm import collocations as module


def _expected(rows, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        ranked = []
        for phrase, a in frequent.items():
            size = len(phrase)
            if any(len(q) > size and 100 * b >= 80 * a and any(q[i:i + size] == phrase for i in range(len(q) - size + 1)) for q, b in frequent.items()):
                continue
            score, _, left, right = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, size))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, place, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _rows(size=900):
    """Sentences made up of few words, so that phrases repeat and scores tie."""
    chance = random.Random(3)
    words = ["new", "York", "City", "hall", "the", "of", "été", "a", "b-c", "x"]
    texts = []
    for i in range(size):
        chosen = [chance.choice(words) for _ in range(chance.randrange(12))] + ["new", "york", "city"] * (i % 3)
        texts.append(("".join(w + chance.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in chosen), chance.choice(["en", "en", "fr", None, "und"])))
    return texts + [(None, "en"), ("", None), ("  \n.", "de")]


def test_phrases_equal_plain_counting(spark):
    rows = _rows()
    documents = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, score int").repartition(4)
    assert sorted(map(tuple, module.collocations(documents).collect())) == _expected(rows)
    assert sorted(map(tuple, module.collocations(documents, top=7).collect())) == _expected(rows, 7)


def test_pairs_too_common_for_one_group(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWDED", 100)
    monkeypatch.setattr(module, "GROUP_SUFFIXES", 500)
    rows = _rows(400)
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert sorted(map(tuple, module.collocations(documents).collect())) == _expected(rows)


def test_words_spelt_like_a_language(spark):
    rows = [("Que es esto, en fr es que", "es"), ("que en es fr en es", "en"), ("es und en fr", "fr"), ("hier und da und es", None)] * 40
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, module.collocations(documents).collect())) == _expected(rows)


def test_frequent_buckets_come_in_few_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWDED", 40)
    buckets = spark.range(1 << 18).selectExpr("id AS key", "20 + id % 30 AS n")
    rows = sorted(module.pair_flags(buckets).collect())
    assert [r.part for r in rows] == list(range(4))
    n = 20 + np.arange(1 << 18) % 30
    for name, least in (("frequent", 30), ("crowded", 40)):
        assert (np.unpackbits(np.frombuffer(b"".join(r[name] for r in rows), dtype=np.uint8)) == (n >= least)).all()


def test_tables_without_phrases(spark):
    assert module.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert module.collocations(spark.createDataFrame([(None, None), ("one", "en")], "text string, lang string")).count() == 0
