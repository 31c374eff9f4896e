"""Find benchmark items whose text lies in training documents, by greedy string tiling.

Rolling hashes of a few words (seeds) of the benchmark meet those of the documents in a
join.  Shared seeds in a row are a match; the longest match is marked first, its words
are taken out, and so on, so parts of an item count wherever they stand in the document.
A document is contaminated if these tiles cover enough of the item.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import spans

#: Size of the bitmap that keeps most foreign seeds out of the join, whatever the benchmark's size.
FILTER_BITS = 1 << 24


def _seeds(block: spans.Block, n: int) -> tuple[np.ndarray, np.ndarray, spans.Tokens]:
    """Hashes of ``n`` successive letter-and-digit tokens, case ignored, with the first one's index."""
    tokens = spans.tokens(block, spans.ALNUM_BYTES)
    hashes = spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES)
    return *spans.ngrams(hashes, tokens.at, n), tokens


def tile(pairs: list[tuple[int, int]], n: int) -> list[tuple[int, int, int]]:
    """Tiles (first token in the document, in the item, length) from positions of shared seeds."""
    runs: list[tuple[int, int, int]] = []
    for diagonal, d in sorted({(d - i, d) for d, i in pairs}):
        if runs and runs[-1][0] == diagonal and runs[-1][1] + runs[-1][2] - n + 1 == d:
            runs[-1] = (diagonal, runs[-1][1], runs[-1][2] + 1)
        else:
            runs.append((diagonal, d, n))
    queue = [(-length, d, d - diagonal) for diagonal, d, length in runs]
    heapify(queue)
    in_document: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while queue:
        length, d, i = heappop(queue)
        free = [k for k in range(-length) if d + k not in in_document and i + k not in in_item]
        if len(free) == -length:
            tiles.append((d, i, -length))
            in_document.update(range(d, d - length))
            in_item.update(range(i, i - length))
            continue
        first = 0  # what is left of a match that a longer one has cut
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - first >= n:
                    heappush(queue, (first - k, d + free[first], i + free[first]))
                first = k
    return tiles


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bitmap of the seeds' lowest bits; its size is fixed."""
    bit = F.pmod(F.col("seed"), F.lit(FILTER_BITS))
    rows = (seeds.select(F.shiftright(bit, 5).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 32 as int))").alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    words = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little").astype(bool)


def contaminated(documents: DataFrame, benchmark: DataFrame, seed_words: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``n_tiles`` of each document and item that match.

    ``coverage`` is the share of the item's words that lie in tiles of at least
    ``seed_words`` words.  Null and shorter texts match nothing.  Repeated rows give one
    result row; different items of one number are compared apart, and the best match counts;
    further columns are ignored.
    """
    def item_seeds(rows, block):
        seeds, first, tokens = _seeds(block, seed_words)
        text = tokens.doc[first]
        yield pa.RecordBatch.from_arrays(
            [*[rows.column(c).take(pa.array(text)) for c in ("item_id", "item_version")], pa.array(seeds.view(np.int64)),
             pa.array((first - tokens.at[text]).astype(np.int32)), pa.array(np.diff(tokens.at)[text].astype(np.int32))],
            ["item_id", "item_version", "seed", "in_item", "n_words"])

    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = (benchmark.select("item_id", F.xxhash64("text").alias("item_version"), "text").distinct()
             .mapInArrow(spans.over_texts(item_seeds), f"item_id {item_type}, item_version long, seed long, in_item int, n_words int"))
    known = _seed_filter(items)

    def document_seeds(rows, block):
        seeds, first, tokens = _seeds(block, seed_words)
        hit = np.flatnonzero(known[(seeds % spans.U64(FILTER_BITS)).astype(np.int64)])
        text = tokens.doc[first[hit]]
        yield pa.RecordBatch.from_arrays(
            [rows.column(c).take(pa.array(text)) for c in ("doc_id", "version")]
            + [pa.array(seeds[hit].view(np.int64)), pa.array((first[hit] - tokens.at[text]).astype(np.int32))],
            ["doc_id", "version", "seed", "in_document"])

    def cover(batches):
        for batch in batches:
            rows = []
            for found, n_words in zip(batch.column("pairs").to_pylist(), batch.column("n_words").to_pylist()):
                tiles = tile([(p["in_document"], p["in_item"]) for p in found], seed_words)
                rows.append((sum(length for *_, length in tiles) / n_words, len(tiles)))
            share, count = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(share, pa.float64()), pa.array(count, pa.int32())],
                ["doc_id", "item_id", "coverage", "n_tiles"])

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
            .mapInArrow(spans.over_texts(document_seeds), "doc_id long, version long, seed long, in_document int")
            .join(items, "seed").groupBy("doc_id", "version", "item_id", "item_version", "n_words")
            .agg(F.collect_set(F.struct("in_document", "in_item")).alias("pairs"))
            # Tiles cover at most as many words as their seeds touch.
            .where(F.size("pairs") * seed_words >= F.col("n_words") * min_coverage)
            .mapInArrow(cover, f"doc_id long, item_id {item_type}, coverage double, n_tiles int")
            .where(F.col("coverage") >= min_coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("n_tiles").alias("n_tiles")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that hold a benchmark item."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
