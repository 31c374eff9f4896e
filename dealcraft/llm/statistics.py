"""Statistics of whole texts, computed for a block of texts at once."""

from __future__ import annotations

import numpy as np

from dealcraft.llm import spans
from dealcraft.llm.spans import U64, Block, Tokens, byte_table, total

SYMBOLS = byte_table(b"#*$%&|<>")
_STARTS = byte_table(bytes(range(0x80, 0xC0)), complement=True)  # bytes that begin a character
_CLASSES = {
    "upper": byte_table(bytes(range(65, 91))),
    "digit": byte_table(b"0123456789"),
    "stop": byte_table(b".!?"),
    "comma": byte_table(b",;:"),
    "symbol": SYMBOLS,
    "bracket": byte_table(b"()[]{}\"'@/\\_=+-"),
    "wide": byte_table(bytes(range(0xC0, 256))),
}


def rule_counts(block: Block, words: Tokens, hashes: np.ndarray, window: int = 8) -> dict[str, np.ndarray]:
    """Counts behind the plain quality rules.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that equal an earlier line of the text;
    ``n_repeat_words``, the words in ``window``-word passages found twice or more in it.
    """
    lines = spans.lines(block)
    first_word = np.searchsorted(words.start, lines.start)
    filled = np.flatnonzero(first_word < np.searchsorted(words.start, lines.end))
    line_keys = spans.within(spans.span_hashes(block.data, lines.start[filled], lines.end[filled]), lines.doc[filled])
    passages, first = spans.ngrams(hashes, words.at, window)
    twice = first[spans.repeated(spans.within(passages, words.doc[first]))]
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + window, -1)
    return {
        "n_words": np.diff(words.at),
        "word_chars": total(_STARTS[block.data] & spans.WORD_BYTES[block.data], block.offsets),
        "n_symbols": total(SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(lines.doc[filled][spans.later_copies(line_keys)], minlength=block.size),
        "n_repeat_words": total(np.cumsum(covered[:-1]) > 0, words.at),
    }


def features(block: Block) -> np.ndarray:
    """One row of 20 statistics for each text: lengths, character classes, repetition and variety."""
    words = spans.tokens(block)
    hashes = spans.span_hashes(block.data, words.start, words.end, spans.FOLDED_CODES)
    counts = rule_counts(block, words, hashes)
    n_words, n_lines = np.maximum(counts["n_words"], 1), np.diff(spans.lines(block).at)
    chars = np.maximum(counts["word_chars"], 1)
    length = words.end - words.start
    last, initial = block.data[words.end - 1], block.data[words.start]
    copies = spans.later_copies(spans.within(hashes, words.doc))
    pairs, first = spans.ngrams(hashes, words.at, 2)
    pair_copies = np.bincount(words.doc[first][spans.later_copies(spans.within(pairs, words.doc[first]))],
                              minlength=block.size)
    columns = [
        np.log1p(counts["n_words"]), np.log1p(n_lines), counts["word_chars"] / n_words,
        total(length * length, words.at) / n_words, n_words / n_lines,
        counts["n_dup_lines"] / n_lines, counts["n_repeat_words"] / n_words,
        total(copies, words.at) / n_words, pair_copies / n_words,
        total(length == 1, words.at) / n_words,
        total(_CLASSES["upper"][initial], words.at) / n_words,
        total(_CLASSES["stop"][last], words.at) / n_words,
        total(_CLASSES["symbol"][last] | _CLASSES["bracket"][last], words.at) / n_words,
        *(total(table[block.data], block.offsets) / chars for table in _CLASSES.values()),
    ]
    return np.column_stack(columns).astype(np.float32)


__all__ = ["SYMBOLS", "U64", "features", "rule_counts"]
