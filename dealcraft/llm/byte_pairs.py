"""Byte-level BPE: encode texts into token ids by a table of ranks, and decode ids.

Texts are cut into words by the usual split pattern (contractions, letters, numbers, other
signs, white space).  Each different word becomes rows of (word, position, token), at first
one for each byte.  A recursive query joins neighbouring tokens with the table of merges and
contracts the leftmost pair of least rank, until no pair of a word can be merged.  Decoding
joins ids with the vocabulary and puts the bytes together in the order of the ids.

DuckDB runs these queries inside the tasks, on the words of one block of texts.  A worker
keeps the words that it has encoded, up to ``KEPT_WORDS``, for its later blocks and tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from dealcraft.llm import spans

RANKS_FILE = "byte_bpe_50k.tiktoken"
KEPT_WORDS = 3_000_000
#: Longer words are contracted at many places at once.
LONG_WORD = 255

#: One merge for each word and step.  ``spot`` packs a token's word and place, so that one order serves all words;
#: ``best`` packs a pair's rank and the places of its two tokens.
CONTRACT_WORDS_SQL = """
WITH RECURSIVE step(spot, token, open) AS (
    SELECT (word << 8) + place, token, true FROM word_bytes
    UNION ALL (
    WITH pairs AS MATERIALIZED (
        SELECT spot, token, after, merged
        FROM (SELECT spot, token, lead(spot) OVER w AS after, lead(token) OVER w AS second
              FROM step WHERE open WINDOW w AS (ORDER BY spot)) AS t
        LEFT JOIN merges AS m ON m.pair = (t.token::BIGINT << 32) + t.second AND after >> 8 = spot >> 8),
    least AS (SELECT spot >> 8 AS word, min((merged::BIGINT << 16) + ((spot & 255) << 8) + (after & 255)) AS best FROM pairs GROUP BY word)
    SELECT spot, CASE WHEN ((best >> 8) & 255) = (spot & 255) THEN best >> 16 ELSE token END::INT, best IS NOT NULL
    FROM pairs JOIN least ON word = spot >> 8
    WHERE best IS NULL OR (best & 255) <> (spot & 255)))
SELECT spot >> 8 AS word, token FROM step WHERE NOT open ORDER BY spot
"""

#: The same result for long words.  What happens more than a token's greatest length away cannot reach a pair before it
#: is merged, so each pair of least rank within that distance is merged at once.  Of successive pairs of equal rank,
#: every other one is merged, unless a merge could make a pair of still lower rank (not ``calm``): then only the leftmost.
CONTRACT_LONG_WORDS_SQL = """
WITH RECURSIVE step(word, place, token, open) AS (
    SELECT word, place, token, true FROM word_bytes
    UNION ALL
    SELECT word, place, CASE WHEN chosen THEN merged ELSE token END, open FROM (
        SELECT *, lag(chosen, 1, false) OVER w AS swallowed FROM (
            SELECT *, coalesce(merged = least AND CASE WHEN calm THEN nth % 2 = 1 AND begun ELSE leftmost = place END, false) AS chosen FROM (
                SELECT *, row_number() OVER r AS nth, first_value(merged = least) OVER r AS begun FROM (
                    SELECT *, sum(CASE WHEN merged IS DISTINCT FROM before THEN 1 ELSE 0 END) OVER w AS run FROM (
                        SELECT *, lag(merged) OVER w AS before, min(merged) OVER near AS least, arg_min(place, (merged, place)) OVER near AS leftmost,
                               max(merged) OVER (PARTITION BY word) IS NOT NULL AS open
                        FROM (SELECT t.*, merged, calm
                              FROM (SELECT word, place, token, lead(token) OVER w AS second
                                    FROM step WHERE open WINDOW w AS (PARTITION BY word ORDER BY place)) AS t
                              LEFT JOIN merges AS m ON m.pair = (t.token::BIGINT << 32) + t.second)
                        WINDOW w AS (PARTITION BY word ORDER BY place),
                               near AS (PARTITION BY word ORDER BY place RANGE BETWEEN {reach} PRECEDING AND 2 * {reach} FOLLOWING))
                    WINDOW w AS (PARTITION BY word ORDER BY place))
                WINDOW r AS (PARTITION BY word, run ORDER BY place)))
        WINDOW w AS (PARTITION BY word ORDER BY place))
    WHERE NOT swallowed)
SELECT word, token FROM step WHERE NOT open ORDER BY word, place
"""

#: All pairs of tokens that make a token.  A merge is calm if no pair with the merged token has a lower rank.
MERGES_SQL = """
CREATE TABLE merges AS
WITH cut AS (SELECT token AS merged, piece, unnest(range(1, octet_length(piece))) AS n FROM vocabulary),
     pair AS (SELECT a.token AS first, b.token AS second, merged
              FROM (SELECT merged, hex(piece)[:2 * n] AS head, hex(piece)[2 * n + 1:] AS tail FROM cut)
              JOIN (SELECT token, hex(piece) AS head FROM vocabulary) AS a USING (head)
              JOIN (SELECT token, hex(piece) AS tail FROM vocabulary) AS b USING (tail)),
     follow AS (SELECT token, min(merged) AS least
                FROM (SELECT first AS token, merged FROM pair UNION ALL SELECT second, merged FROM pair) GROUP BY token)
SELECT (first::BIGINT << 32) + second AS pair, merged, coalesce(least > merged, true) AS calm FROM pair LEFT JOIN follow ON token = merged
"""

DECODE_SQL = """
SELECT text, list(piece ORDER BY place) AS pieces FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space or another sign.

    An encoding whose pattern is one class keeps just the characters of that class, which shows the
    classes of the very Unicode version that reference encodings use.
    """
    classes = np.zeros(0x110000, dtype=np.uint8)
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        alone = tiktoken.Encoding(pattern, pat_str=pattern + "+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kept = bytes(alone.encode_ordinary(everything)).decode()
        classes[np.frombuffer(kept.encode("utf-32-le"), dtype=np.uint32)] = kind
    return classes


def split_words(block: spans.Block) -> spans.Tokens:
    """Bounds of the words of each text, by the split pattern

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """
    first_bytes = np.flatnonzero((block.data & 0xC0) != 0x80)
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    kinds = character_classes()[points]
    n = len(points)
    new_text = np.zeros(n + 1, dtype=bool)
    new_text[np.searchsorted(first_bytes, block.offsets)] = True
    begins = np.ones(n + 1, dtype=bool)
    begins[1:n] = new_text[1:n] | (kinds[1:] != kinds[:-1])
    # The last white space before another character stands alone, or belongs to the next word if it is a space.
    led = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~new_text[1:n]) + 1
    begins[led - 1] = True
    begins[led[points[led - 1] == 32]] = False
    # Contractions are words, where an apostrophe begins one.
    follows = [np.concatenate([np.where(new_text[k:n], 0, points[k:]), np.zeros(min(k, n), dtype=np.uint32)]) for k in (1, 2)]
    quote = np.flatnonzero((points == ord("'")) & begins[:n])
    one, two = follows[0][quote], np.where(follows[0][quote] > 0, follows[1][quote], 0)
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        length[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
    quote, length = quote[length > 0], length[length > 0]
    begins[quote + 1] = False
    begins[quote + 1 + length] = True
    start = first_bytes[begins[:n]]
    return spans.Tokens(start, np.append(start[1:], len(block.data))[:len(start)], np.searchsorted(start, block.offsets))


class Encoder:
    """Queries over one table of ranks, with the words encoded so far."""

    def __init__(self, ranks: bytes):
        lines = [line.split() for line in ranks.splitlines() if line.strip()]
        pieces, tokens = [base64.b64decode(piece) for piece, _ in lines], [int(rank) for _, rank in lines]
        self.reach = max(map(len, pieces), default=1)
        self.connection = duckdb.connect(config={"threads": 1})
        self._load("pieces", {"token": pa.array(tokens, pa.int32()), "piece": pa.array(pieces, pa.binary())})
        self.connection.execute("CREATE TABLE vocabulary AS SELECT * FROM pieces")
        self.connection.execute(MERGES_SQL)
        whole = dict(zip(pieces, tokens))
        self.byte_tokens = np.array([whole[bytes([b])] for b in range(256)], dtype=np.int32)
        self.whole = self._hashed(pieces, tokens)
        self._forget()

    def _load(self, name: str, columns: dict) -> None:
        self.connection.register(name, pa.table(columns))

    @staticmethod
    def _hashed(pieces: list[bytes], tokens: list[int]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        end = np.cumsum(sizes)
        hashes = spans.span_hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), end - sizes, end)
        order = np.argsort(hashes)
        return hashes[order], np.array(tokens, dtype=np.int32)[order]

    def _forget(self) -> None:
        """Begin with the words that are tokens themselves."""
        self.words, self.ids = self.whole
        self.first = np.arange(len(self.words))
        self.sizes = np.ones(len(self.words), dtype=np.int64)

    def _contract(self, data: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words one after the other, and how many each has."""
        ids, counts = [], np.zeros(len(start), dtype=np.int64)
        long = sizes > LONG_WORD
        order = np.concatenate([np.flatnonzero(~long), np.flatnonzero(long)])
        for which, query in ((np.flatnonzero(~long), CONTRACT_WORDS_SQL), (np.flatnonzero(long), CONTRACT_LONG_WORDS_SQL.format(reach=self.reach))):
            if len(which):
                n = sizes[which]
                self._load("word_bytes", {"word": np.repeat(which, n), "place": np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n),
                                          "token": self.byte_tokens[spans.gathered(data, start[which], n)]})
                found = self.connection.sql(query).to_arrow_table()
                counts += np.bincount(found["word"].to_numpy(), minlength=len(start))
                ids.append(found["token"].to_numpy())
        first = np.zeros(len(start), dtype=np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return spans.gathered(np.concatenate(ids), first, counts), counts

    def encode(self, block: spans.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the bounds of each text's ids."""
        words = split_words(block)
        if not len(words.start):
            return np.zeros(0, dtype=np.int32), np.zeros(block.size + 1, dtype=np.int64)
        hashes, at, word = np.unique(spans.span_hashes(block.data, words.start, words.end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.words, hashes)
        new = np.flatnonzero(self.words[np.minimum(place, len(self.words) - 1)] != hashes)
        if len(new):
            if len(self.words) + len(new) > KEPT_WORDS and len(self.words) > len(self.whole[0]):
                self._forget()
                return self.encode(block)
            ids, counts = self._contract(block.data, words.start[at[new]], (words.end - words.start)[at[new]])
            self.first = np.insert(self.first, place[new], len(self.ids) + np.cumsum(counts) - counts)
            self.sizes = np.insert(self.sizes, place[new], counts)
            self.words = np.insert(self.words, place[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.words, hashes)
        place = place[word]
        sizes = self.sizes[place]
        return spans.gathered(self.ids, self.first[place], sizes), np.concatenate([[0], np.cumsum(sizes)])[words.at]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The bytes of each text, given the ids of all texts and their bounds."""
        sizes = np.diff(at)
        self._load("ids", {"text": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(len(ids)), "token": ids})
        found = self.connection.sql(DECODE_SQL).to_arrow_table().combine_chunks()
        texts = [b""] * len(sizes)
        if found.num_rows:
            pieces = found["pieces"].chunk(0)
            joined = pieces.flatten().cast(pa.large_binary())
            bounds = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
            data = memoryview(joined.buffers()[2] or b"")
            ends = bounds[np.cumsum(sizes[sizes > 0])]
            for text, low, high in zip(found["text"].to_pylist(), [int(bounds[0]), *ends[:-1].tolist()], ends.tolist()):
                texts[text] = bytes(data[low:high])
        return texts


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """A worker's encoder, kept for its later tasks."""
    return Encoder(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A file of base64-coded tokens with their ranks; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of each row's text; a null or empty text has no ids.

    Repeated rows give repeated results; further columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encoded(rows: pa.RecordBatch, block: spans.Block) -> Iterator[pa.RecordBatch]:
        ids, at = encoder(shared.value).encode(block)
        yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(spans.over_texts(encoded), "doc_id long, ids array<int>")


def _id_blocks(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, ids and bounds of blocks of whole lists; null counts as an empty list."""
    sizes = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    ids, low = column.flatten().to_numpy(zero_copy_only=False), 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + most, side="right")) - 1)
        yield low, ids[sizes[low]:sizes[high]], sizes[low:high + 1] - sizes[low]
        low = high


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the ``bytes`` that each row's ``ids`` stand for; no ids give no bytes.

    Ids must be in the table of ranks.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, ids, at in _id_blocks(batch["ids"]):
                texts = encoder(shared.value).decode(ids, at)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, len(texts)), pa.array(texts, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, bytes binary")


def round_trips(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text in one pass, and give digests of both.

    ``n_tokens``; ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers; ``decoded_sha256`` of the
    decoded bytes.  Nulls, repeated rows and further columns are treated as by ``encode_texts``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def digests(rows: pa.RecordBatch, block: spans.Block) -> Iterator[pa.RecordBatch]:
        ids, at = encoder(shared.value).encode(block)
        texts = encoder(shared.value).decode(ids, at)
        coded = memoryview(ids.astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(np.diff(at)), pa.array([sha256(coded[4 * a:4 * b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]),
             pa.array([sha256(text).hexdigest() for text in texts])], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
            .mapInArrow(spans.over_texts(digests), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of every stored document through the tokenizer in ``TOKENIZER_DIR``."""
    return round_trips(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks())
