"""Token spans and hashes against plain Python loops."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealcraft.llm import spans

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t\r\x1c日", max_size=30)), max_size=12)


def pieces(block, tokens):
    return [[bytes(block.data[tokens.start[k]:tokens.end[k]]) for k in range(tokens.at[i], tokens.at[i + 1])]
            for i in range(block.size)]


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_words_and_lines_follow_plain_splitting(texts, size):
    words, lines = [], []
    for block in spans.blocks(pa.array(texts, pa.string()), max_bytes=size):
        words += pieces(block, spans.tokens(block))
        lines += pieces(block, spans.lines(block))
    assert words == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
    assert lines == [(t or "").encode().split(b"\n") for t in texts]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_exactly_for_equal_tokens(texts):
    for block in spans.blocks(pa.array(texts, pa.string())):
        tokens = spans.tokens(block)
        words = [w for text in pieces(block, tokens) for w in text]
        hashes = spans.span_hashes(block.data, tokens.start, tokens.end)
        assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
        counts = Counter(words)
        assert spans.repeated(hashes).tolist() == [counts[w] > 1 for w in words]
        assert spans.later_copies(hashes).tolist() == [w in words[:i] for i, w in enumerate(words)]
        pairs, first = spans.ngrams(hashes, tokens.at, 2)
        expected = [(words[i], words[i + 1]) for i in range(len(words) - 1) if tokens.doc[i] == tokens.doc[i + 1]]
        assert [(words[i], words[i + 1]) for i in first] == expected
        assert len(set(pairs.tolist())) == len(set(expected))


def test_long_spans_and_folded_case():
    text = "A" * 3_000_000 + " " + "a" * 3_000_000 + " b"
    block = next(spans.blocks(pa.array([text])))
    tokens = spans.tokens(block)
    plain = spans.span_hashes(block.data, tokens.start, tokens.end)
    folded = spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES)
    assert plain[0] != plain[1] and folded[0] == folded[1] != folded[2]


def test_totals_with_empty_ranges():
    flags = np.array([1, 0, 1, 1])
    assert spans.total(flags, np.array([0, 0, 2, 2, 4, 4])).tolist() == [0, 1, 0, 2, 0]
