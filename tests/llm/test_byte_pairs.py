"""Tokenizer operator against a reference encoding with the same ranks and pattern."""

import base64
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from dealcraft.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, byte_pairs.read_ranks().splitlines())}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    signs = random.Random(5)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "T", "1", "é", "中", " ", "!", "--", "\U0001f600", "ing", "the"]
    mixed = ["".join(signs.choice(parts) for _ in range(signs.randrange(14))) for _ in range(400)]
    # Long words without a break: one repeated sign, a repeated word, and random letters.
    long = ["a" * 3000, "-" * 777, " " * 2000 + "x", "\n" * 301 + " \n" * 200, "the" * 400, "中" * 400,
            "".join(signs.choice("abcdeth") for _ in range(900)), "".join(signs.choice(["ing", "ion", "tion"]) for _ in range(300))]
    return ["", "it's we'll 'stop ''s  's \n's", *mixed, *long]


def test_ids_and_round_trip_equal_the_reference(spark, reference):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(len(texts), None, "extra")], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_texts(documents.repartition(3), byte_pairs.read_ranks())
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {**{i: reference.encode_ordinary(t) for i, t in enumerate(texts)}, len(texts): []}
    decoded = {r.doc_id: bytes(r.bytes) for r in byte_pairs.decode_ids(encoded, byte_pairs.read_ranks()).collect()}
    assert decoded == {**{i: t.encode() for i, t in enumerate(texts)}, len(texts): b""}


def test_digests_of_stored_documents(spark, sf_tiny, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    found = byte_pairs.tokenized_documents(spark, sf_tiny).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = np.array(reference.encode_ordinary(texts[row.doc_id]), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


def test_repeated_rows_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "same text"), (1, "same text")], "doc_id int, text string")
    ranks = byte_pairs.read_ranks()
    assert byte_pairs.round_trips(documents, ranks).groupBy("ids_sha256").count().collect()[0]["count"] == 2
    assert byte_pairs.round_trips(documents.where(F.lit(False)), ranks).count() == 0


def test_merged_pairs_may_have_lower_ranks_than_their_parts():
    """A vocabulary in which merging every equal pair at once would be wrong."""
    pieces = [bytes([b]) for b in range(256)] + [b"aba", b"ab", b"abab", b"ba"]
    ranks = b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces))
    reference = tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    own = byte_pairs.Encoder(ranks)
    letters = random.Random(2)
    for size in (5, 9, 300, 700):
        for _ in range(20):
            word = "".join(letters.choice("aab") for _ in range(size)) if size != 300 else "ab" * 150
            block = next(byte_pairs.spans.blocks(byte_pairs.pa.array([word])))
            assert own.encode(block)[0].tolist() == reference.encode_ordinary(word)
