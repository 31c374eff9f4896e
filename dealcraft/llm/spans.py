"""Token spans and hashes of whole Arrow text columns, as numpy arrays.

The operators that need every word of every text work on blocks of
concatenated UTF-8 bytes: word bounds come from one pass over the bytes, and the
hash of any span from prefix sums of a polynomial over random byte codes, so no
Python loop runs per word.  A block holds a few megabytes of text, or one longer
text; a text is never split between blocks, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
U64 = np.uint64


def byte_table(characters: bytes, complement: bool = False) -> np.ndarray:
    """Flags of the 256 byte values that are among ``characters`` (or are not)."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, dtype=np.uint8)] = True
    return ~table if complement else table


WHITESPACE = b" \t\n\v\f\r"
WORD_BYTES = byte_table(WHITESPACE, complement=True)
#: Letters and digits; every byte of a non-ASCII character counts as a letter.
ALNUM_BYTES = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column, as joined bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


class Tokens(NamedTuple):
    """Byte bounds of the tokens of a block; text ``i`` owns tokens ``at[i]`` to ``at[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    at: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Block(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def tokens(block: Block, members: np.ndarray = WORD_BYTES) -> Tokens:
    """Maximal runs of ``members`` bytes within each text."""
    inside = members[block.data]
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return Tokens(none, none, np.zeros(block.size + 1, dtype=np.int64))
    edge = np.empty(len(inside) + 1, dtype=bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    cuts = np.unique(cuts[inside[np.maximum(cuts - 1, 0)] & inside[np.minimum(cuts, len(inside) - 1)]])
    bounds = np.flatnonzero(edge)
    if len(cuts):  # a token would run on into the next text
        bounds = np.sort(np.concatenate([bounds, cuts, cuts]))
    start, end = bounds[0::2], bounds[1::2]
    return Tokens(start, end, np.searchsorted(start, block.offsets))


def lines(block: Block) -> Tokens:
    """The ``\\n``-split lines of each text; an empty text has one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([block.offsets[1:], breaks]), kind="stable")
    counts = np.diff(np.searchsorted(breaks, block.offsets)) + 1
    return Tokens(start, end, np.concatenate([[0], np.cumsum(counts)]))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    forward, back = np.full(length, _BASE, dtype=U64), np.full(length, pow(_BASE, -1, 1 << 64), dtype=U64)
    forward[0] = back[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(back)


def _size_class(length: int) -> int:
    """Power tables are kept for the usual segment and rebuilt only for longer spans."""
    return max(SEGMENT_BYTES * 2, 1 << int(length).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def _codes(seed: int, fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, _MASK, 256, dtype=U64, endpoint=True)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


CODES = _codes(7, fold_case=False)
#: ASCII letters hash alike in either case.
FOLDED_CODES = _codes(7, fold_case=True)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; ``start`` must not fall."""
    out = np.empty(len(start), dtype=U64)
    low = 0
    while low < len(start):
        base = int(start[low])
        high = int(np.searchsorted(start, base + SEGMENT_BYTES, side="left"))
        high = max(high, low + 1)
        stop = int(end[low:high].max())
        forward, back = _powers(_size_class(stop - base + 1))
        sums = np.zeros(stop - base + 1, dtype=U64)
        np.cumsum(codes[data[base:stop]] * forward[:stop - base], out=sums[1:])
        s, e = start[low:high] - base, end[low:high] - base
        out[low:high] = (sums[e] - sums[s]) * back[s] + (e - s).astype(U64)
        low = high
    return mix(out)


def ngrams(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` successive tokens of one text, and the index of each one's first token."""
    if len(hashes) < n:
        return np.zeros(0, dtype=U64), np.zeros(0, dtype=np.int64)
    joined = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        joined = joined * U64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    left = np.repeat(at[1:], np.diff(at))[:len(joined)] - np.arange(len(joined))
    first = np.flatnonzero(left >= n)
    return mix(joined[first]), first


def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags[bounds[i]:bounds[i + 1]]``; the bounds cover all flags."""
    sums = np.zeros(len(bounds) - 1, dtype=np.int64)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])  # reduceat has no sum of an empty range
    if len(filled):
        sums[filled] = np.add.reduceat(flags, bounds[filled], dtype=np.int64)
    return sums


def gathered(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[first[i]:first[i] + sizes[i]]`` for all ``i``, joined."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))]


def repeated(values: np.ndarray) -> np.ndarray:
    """Flags of the values that occur twice or more, first occurrences included."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[place] == values


def later_copies(values: np.ndarray) -> np.ndarray:
    """Flags of the values that occurred before."""
    again = np.flatnonzero(repeated(values))
    out = np.zeros(len(values), dtype=bool)
    if len(again):
        _, first = np.unique(values[again], return_index=True)
        out[again] = True
        out[again[first]] = False
    return out


def within(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if the text is the same, too."""
    return mix(hashes + mix((doc + 1).astype(U64)))


def over_texts(compute):
    """A ``mapInArrow`` function calling ``compute(rows, block)`` for each block of the ``text`` column.

    ``rows`` is the record batch of the block's rows; ``compute`` yields record batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                yield from compute(batch.slice(block.first, block.size), block)
    return run
