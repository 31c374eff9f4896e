"""Score documents with a stupid-backoff bigram model of the whole corpus.

The score of a word after another is the pair's share of the first word's occurrences if
the pair also occurs in other documents, else 0.4 times the word's own share; a document's
score is the mean logarithm over its words.  Every word and pair has its own exact count.

Counts of words of at least one in ``VOCABULARY_SHARE`` and of pairs of at least one in
``COMMON_SHARE`` are sent to all tasks, which bounds their number whatever the corpus.  All
other pairs are dealt out once, packed in arrays: by pair if both words are known, else by
the rare word, so that the occurrences that meet give the counts of both.  A pair of two
rare words is dealt out by each of them.  No word or pair dealt out is common enough to
fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.spans import U64
from dealcraft.llm.storage import stored

BACKOFF = 0.4
VOCABULARY_SHARE = 1 << 20
COMMON_SHARE = 1 << 16
BUCKET_WORDS = 1 << 20
FLUSH_KEYS = 2_000_000
_SHIFT = 21  # bits of a word number
_TEXT, _KNOWN, _RARE_FIRST, _RARE_SECOND = range(4)
_EDGE = U64(0)  # stands for the missing word before or after a text


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    """Count the keys of all blocks, handing on what has been counted whenever it grows large."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    fresh = 0

    def batch() -> pa.RecordBatch:
        keys, counts = _merged(parts)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    for record_batch in batches:
        for block in spans.blocks(record_batch.column("text")):
            keys, counts = np.unique(keys_of(block), return_counts=True)
            parts.append((keys, counts))
            fresh += len(keys)
            if fresh >= FLUSH_KEYS:
                parts = [_merged(parts)]
                fresh = 0
                if len(parts[0][0]) >= FLUSH_KEYS:
                    yield batch()
                    parts = []
    if parts:
        yield batch()


def _words(block: spans.Block) -> tuple[np.ndarray, spans.Tokens]:
    tokens = spans.tokens(block)
    return spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES), tokens


class Vocabulary:
    """Word hashes in order, with the number of occurrences; number 0 is any rare word."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.counts = np.concatenate([[0], counts[order]])
        self.total = total
        self.log_counts = np.log(np.maximum(self.counts, 1))
        self.alone = np.where(self.counts > 0, np.log(BACKOFF) + self.log_counts - np.log(max(total, 1)), 0.0)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0)

    def common_pairs(self, block: spans.Block, least: float) -> np.ndarray:
        """Pairs, each as one number, of words that occur ``least`` times or more."""
        hashes, tokens = _words(block)
        numbers = self.numbers(hashes)
        often = self.counts[numbers] >= max(least, 1)
        first = np.flatnonzero((np.diff(tokens.doc) == 0) & often[:-1] & often[1:])
        return (numbers[first] << _SHIFT) | numbers[first + 1]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    change = np.ones(len(columns[0]), dtype=bool)
    change[1:] = False
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def _occurrences(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An index for each different row and keys, with their number, that of the keys, and of the first key."""
    order = np.lexsort((rows, *keys[::-1]))
    rows, keys = rows[order], [k[order] for k in keys]
    at = _starts(rows, *keys)

    def sizes(starts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(starts, len(rows)))[np.searchsorted(starts, at, "right") - 1]

    return order[at], sizes(at), sizes(_starts(*keys)), sizes(_starts(keys[0]))


def _packed(kind: int, buckets: int, base: int, rows: np.ndarray, *keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Bucket, kind and contents of arrays that hold the keys of one bucket each, with rows counted from ``base``."""
    bucket = (spans.mix(keys[0].view(U64)) % U64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, offsets, keys = bucket[order], (rows - base).astype(np.uint32)[order], [k[order] for k in keys]
    at = _starts(bucket)
    for low, high in zip(at.tolist(), np.append(at[1:], len(order)).tolist()):
        yield int(bucket[low]), kind, b"".join(c[low:high].tobytes() for c in (*keys, offsets))


def _unpacked(table: pa.Table, kind: int, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows and keys of all arrays of a kind."""
    rows, keys = [np.zeros(0, dtype=np.int64)], [[np.zeros(0, dtype=U64)] for _ in range(width)]
    part = table.filter(pc.equal(table["kind"], kind))
    for base, data in zip(part["base"].to_pylist(), part["data"].to_pylist()):
        n = len(data) // (8 * width + 4)
        for k in range(width):
            keys[k].append(np.frombuffer(data, U64, n, 8 * n * k))
        rows.append(np.frombuffer(data, np.uint32, n, 8 * n * width) + np.int64(base))
    return np.concatenate(rows), [np.concatenate(k) for k in keys]


def fit_vocabulary(documents: DataFrame) -> Vocabulary:
    """Count all words of all texts and keep those that are not rare."""
    counts = stored(documents.select("text").mapInArrow(lambda batches: _tally(batches, lambda b: _words(b)[0]), "key long, n long")
                    .groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    kept = counts.where(F.col("n") * VOCABULARY_SHARE >= total).toPandas()
    return Vocabulary(kept["key"].to_numpy(dtype=np.int64).view(U64), kept["n"].to_numpy(dtype=np.int64), total)


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` of each row, learnt from all rows.

    ``score`` is the mean natural logarithm of the words' backoff scores, null for a text
    without words.  Case is ignored.  A pair's occurrences in the scored row itself do not
    count as evidence.  Repeated rows are separate documents; further columns are ignored.
    """
    spark = documents.sparkSession
    vocabulary = fit_vocabulary(documents)
    word = spark.sparkContext.broadcast(vocabulary)
    least = vocabulary.total / COMMON_SHARE
    buckets = vocabulary.total // BUCKET_WORDS + 1
    common_rows = (documents.select("text").mapInArrow(
        lambda batches: _tally(batches, lambda b: word.value.common_pairs(b, least)), "key long, n long")
        .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= max(least, 2)).toPandas().sort_values("key"))
    common = spark.sparkContext.broadcast(
        (common_rows["key"].to_numpy(dtype=np.int64), common_rows["n"].to_numpy(dtype=np.int64)))

    def gain(keys: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What pairs of known words seen elsewhere add to the score of their second word alone."""
        others = n - own
        pair = np.log(np.maximum(others, 1)) - word.value.log_counts[keys >> _SHIFT]
        return np.where(others > 0, own * (pair - word.value.alone[keys & ((1 << _SHIFT) - 1)]), 0.0)

    names = ["bucket", "kind", "base", "row", "doc_id", "n_words", "score", "data"]
    results = "base long, row long, doc_id long, n_words long, score double, data binary"

    def explode(batches):
        """For each document a row with what is known at once, and arrays of the pairs to count."""
        keys_common, n_common = common.value
        waiting: dict[int, list] = {_KNOWN: [], _RARE_FIRST: [], _RARE_SECOND: []}
        size, base = 0, None

        def arrays():
            out = [p for kind, parts in waiting.items() if parts
                   for p in _packed(kind, buckets, base, *map(np.concatenate, zip(*parts)))]
            for parts in waiting.values():
                parts.clear()
            bucket, kind, data = zip(*out) if out else [()] * 3
            none = pa.nulls(len(out), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array([base] * len(out), pa.int64()), none, none, none,
                 pa.nulls(len(out), pa.float64()), pa.array(data, pa.binary())], names)

        for batch in batches:
            for block in spans.blocks(batch.column("text")):
                texts = batch.slice(block.first, block.size)
                row = texts.column("row").to_numpy()
                base = int(row[0]) if base is None else base
                hashes, tokens = _words(block)
                numbers, doc, n_words = word.value.numbers(hashes), tokens.doc, np.diff(tokens.at)
                begin, end = tokens.at[:-1][n_words > 0], tokens.at[1:][n_words > 0] - 1
                alone = word.value.alone[numbers]
                alone[begin] -= np.where(numbers[begin] > 0, np.log(BACKOFF), 0.0)  # no pair to back off from
                score = np.bincount(doc, weights=alone, minlength=block.size).astype(float)

                first = np.flatnonzero(np.diff(doc) == 0)
                known = first[(numbers[first] > 0) & (numbers[first + 1] > 0)]
                keys = (numbers[known] << _SHIFT) | numbers[known + 1]
                place = np.minimum(np.searchsorted(keys_common, keys), max(len(keys_common) - 1, 0))
                often = keys_common[place] == keys if len(keys_common) else np.zeros(len(keys), dtype=bool)
                if often.any():
                    both, own = np.unique(doc[known[often]] * len(keys_common) + place[often], return_counts=True)
                    owner, place = np.divmod(both, len(keys_common))
                    score += np.bincount(owner, weights=gain(keys_common[place], n_common[place], own), minlength=block.size)

                before, after = np.full(len(hashes), _EDGE), np.full(len(hashes), _EDGE)
                before[first + 1], after[first] = hashes[first], hashes[first + 1]
                rare = np.flatnonzero(numbers == 0)
                for kind, found in ((_KNOWN, (row[doc[known[~often]]], keys[~often])),
                                    (_RARE_FIRST, (row[doc[rare]], hashes[rare], after[rare])),
                                    (_RARE_SECOND, (row[doc[rare]], hashes[rare], before[rare]))):
                    if len(found[0]):
                        waiting[kind].append(found)
                        size += len(found[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((row % buckets).astype(np.int32)), pa.array(np.full(block.size, _TEXT, dtype=np.int32)),
                     pa.array(np.full(block.size, base)), texts.column("row"), texts.column("doc_id"), pa.array(n_words.astype(np.int64)), pa.array(score),
                     pa.nulls(block.size, pa.binary())], names)
                size += block.size
                if size >= FLUSH_KEYS:
                    yield arrays()
                    size, base = 0, None
        if size:
            yield arrays()

    def count(table: pa.Table) -> pa.Table:
        """Texts as they are, and what the pairs of one bucket add to the score of each row."""
        model = word.value
        rows, (keys,) = _unpacked(table, _KNOWN, 1)
        at, own, n, _ = _occurrences(rows, keys)
        added = [(rows[at], gain(keys[at].view(np.int64), n, own))]

        rows, (one, other) = _unpacked(table, _RARE_FIRST, 2)
        at, own, n, n_first = _occurrences(rows, one, other)
        seen = (n > own) & (other[at] != _EDGE)
        pair = np.log(np.maximum(n - own, 1)) - np.log(n_first)
        added.append((rows[at], np.where(seen, own * (pair - model.alone[model.numbers(other[at])]), 0.0)))

        rows, (one, other) = _unpacked(table, _RARE_SECOND, 2)
        at, own, n, n_second = _occurrences(rows, one, other)
        edge, before = other[at] == _EDGE, model.numbers(other[at])
        alone = np.log(n_second) - np.log(max(model.total, 1)) + np.where(edge, 0.0, np.log(BACKOFF))
        # After a rare word, a pair seen elsewhere is scored where that word is counted.
        pair = np.where(before > 0, np.log(np.maximum(n - own, 1)) - model.log_counts[before], 0.0)
        added.append((rows[at], own * np.where((n > own) & ~edge, pair, alone)))

        rows, place = np.unique(np.concatenate([r for r, _ in added]), return_inverse=True)
        score = np.bincount(place, weights=np.concatenate([s for _, s in added]), minlength=len(rows)).astype(float)
        bases = np.unique(table["base"].to_numpy())
        at = np.searchsorted(rows, bases)  # rows of one base follow each other
        data = [(rows[low:high] - base).astype(np.uint32).tobytes() + score[low:high].tobytes()
                for base, low, high in zip(bases, at, np.append(at[1:], len(rows)))]
        none = pa.nulls(len(bases), pa.int64())
        columns = ["base", "row", "doc_id", "n_words", "score", "data"]
        texts = table.filter(pc.equal(table["kind"], _TEXT)).select(columns)
        return pa.concat_tables([texts, pa.table([pa.array(bases), none, none, none, pa.nulls(len(bases), pa.float64()),
                                                  pa.array(data, pa.binary())], names=columns)])

    def add_up(table: pa.Table) -> pa.Table:
        """The texts of one base with their whole scores."""
        texts = table.filter(pc.is_valid(table["row"])).sort_by("row")
        rows, score = texts["row"].to_numpy(), texts["score"].to_numpy().copy()
        base = table["base"][0].as_py()
        for data in table["data"].drop_null().to_pylist():
            n = len(data) // 12
            score[np.searchsorted(rows, np.frombuffer(data, np.uint32, n) + np.int64(base))] += np.frombuffer(data, np.float64, n, 4 * n)
        n_words = texts["n_words"].to_numpy()
        mean = pa.array(score / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([texts["doc_id"], texts["n_words"], mean], names=["doc_id", "n_words", "score"])

    return (documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
            .mapInArrow(explode, f"bucket int, kind int, {results}")
            .groupBy("bucket").applyInArrow(count, results)
            .groupBy("base").applyInArrow(add_up, "doc_id long, n_words long, score double"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every stored document."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
