"""Phrases of two to four words that occur together more often than their parts suggest.

One pass over the texts counts all words, and all pairs of neighbours in a fixed number of
hash buckets.  A second pass follows every word that begins a frequent pair by its next
three words, up to the first pair that is too rare; equal ones of a block become one row with
a count.  These suffixes are dealt out by their two leading words, or by all four where a
pair is very common.  Each task sorts its suffixes by multikey three-way quicksort: the size
of a part with equal words is the count of that phrase, and parts below the least count are
abandoned unsorted.

Words are compared by 64-bit hashes that include the language, so phrases of different
languages never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.spans import U64
from dealcraft.llm.storage import stored

LEAST_COUNT = 30
LONGEST = 4
TOP_PHRASES = 2000
#: A longer phrase with this share of a phrase's occurrences, in per cent, replaces it.
COVERED_PERCENT = 80
PAIR_BUCKET_BITS = 24
#: Flags of this many neighbouring buckets travel in one row.
FLAGS_IN_ROW = 1 << 16
GROUP_SUFFIXES = 1 << 20
#: Pairs in fuller buckets are dealt out by all words of the suffix.
CROWDED = GROUP_SUFFIXES // 4
PREFILTER_PARTS = 32

_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = spans.byte_table(_BREAKS)
_IN_WORD = spans.byte_table(b" \t" + _BREAKS, complement=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _words(rows: pa.RecordBatch, block: spans.Block) -> tuple[spans.Tokens, np.ndarray, np.ndarray]:
    """The words of a block, their keys, and whether the next word follows in the same piece."""
    tokens = spans.tokens(block, _IN_WORD)
    languages = next(spans.blocks(rows["lang"], max_bytes=1 << 62))
    # Mixed first: a word may be spelt like its language, as "es" is in Spanish.
    language = spans.mix(spans.span_hashes(languages.data, languages.offsets[:-1], languages.offsets[1:]) + U64(1))
    doc = tokens.doc
    keys = spans.mix(spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES) ^ language[doc])
    piece = np.cumsum(_IS_BREAK[block.data])[tokens.start] if len(doc) else doc
    joined = np.append((doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1]), False) if len(doc) else np.zeros(0, dtype=bool)
    return tokens, keys, joined


def _bucket(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (spans.mix(first * U64(3) + second) >> U64(64 - PAIR_BUCKET_BITS)).astype(np.int64)


def _count(rows: pa.RecordBatch, block: spans.Block) -> Iterator[pa.RecordBatch]:
    """Counts of a block's words, and of its pairs by bucket (without a word)."""
    tokens, keys, joined = _words(rows, block)
    keys_found, at, n = np.unique(keys, return_index=True, return_counts=True)
    sizes = (tokens.end - tokens.start)[at]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    data = _LOWER[spans.gathered(block.data, tokens.start[at], sizes)]
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
    names = ["lang", "word", "key", "n"]
    yield pa.RecordBatch.from_arrays([rows["lang"].take(pa.array(tokens.doc[at])), words, pa.array(keys_found.view(np.int64)), pa.array(n)], names)
    first = np.flatnonzero(joined)
    buckets, n = np.unique(_bucket(keys[first], keys[first + 1]), return_counts=True)
    none = pa.nulls(len(buckets), pa.string())
    yield pa.RecordBatch.from_arrays([none, none, pa.array(buckets), pa.array(n)], names)


def _packed_flags(table: pa.Table) -> pa.Table:
    """One row for the buckets of one part: a bit for each frequent one, and one for each crowded one."""
    place = table["key"].to_numpy() % FLAGS_IN_ROW
    frequent, crowded = np.zeros((2, FLAGS_IN_ROW), dtype=bool)
    frequent[place] = True
    crowded[place[table["crowded"].to_numpy()]] = True
    return pa.table([table["part"][:1], pa.array([np.packbits(frequent).tobytes()]), pa.array([np.packbits(crowded).tobytes()])],
                    names=["part", "frequent", "crowded"])


def pair_flags(buckets: DataFrame) -> DataFrame:
    """The buckets (``key``, ``n``) with frequent pairs as bits, in a fixed number of rows however many there are."""
    return (buckets.where(F.col("n") >= LEAST_COUNT).select(F.expr(f"key div {FLAGS_IN_ROW}").alias("part"), "key", (F.col("n") >= CROWDED).alias("crowded"))
            .groupBy("part").applyInArrow(_packed_flags, "part long, frequent binary, crowded binary"))


def _suffixes(keys: np.ndarray, joined: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes that begin with a frequent pair, a row of keys for each, and their counts.

    A key of 0 stands after the end of a piece, or after a pair that is too rare.
    """
    first = np.flatnonzero(joined)
    ahead = np.zeros(len(keys) + LONGEST, dtype=bool)
    ahead[first] = frequent[_bucket(keys[first], keys[first + 1])]
    start = np.flatnonzero(ahead)
    padded = np.concatenate([keys, np.zeros(LONGEST, dtype=U64)])
    suffix, going, mark = [keys[start]], np.ones(len(start), dtype=bool), keys[start]
    for k in range(1, LONGEST):
        going = going & ahead[start + k - 1]
        suffix.append(np.where(going, padded[start + k], U64(0)))
        mark = spans.mix(mark * U64(5) + suffix[-1])
    _, at, n = np.unique(mark, return_index=True, return_counts=True)
    return np.stack([s[at] for s in suffix]), n


def phrase_counts(words: np.ndarray, n: np.ndarray, least: int, depth: int = 0) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort: row, number of leading words and count of each phrase found ``least`` times or more.

    ``words`` has a row for each place in the phrase and a column for each suffix, ``n`` the suffixes' counts.
    Suffixes are known to agree in their first ``depth`` words.
    """
    parts = [(np.arange(len(n)), depth)]
    while parts:
        rows, depth = parts.pop()
        values = words[depth][rows]
        pivot = values[len(values) // 2]
        equal = values == pivot
        for side in (values < pivot, values > pivot):
            part = rows[side]
            if len(part) and n[part].sum() >= least:
                parts.append((part, depth))
        part = rows[equal]
        total = int(n[part].sum())
        if pivot and total >= least:  # 0 stands after the end
            if depth:
                yield int(part[0]), depth + 1, total
            if depth + 1 < len(words):
                parts.append((part, depth + 1))


def _sorted_group(table: pa.Table) -> pa.Table:
    """Counts of the phrases that begin the suffixes of one group.

    Pairs dealt out by all words meet in no single group: the counts of their first two and three
    words here are parts, which are added up later.
    """
    words = np.stack([table[w].to_numpy().view(U64) for w in WORDS])
    n, crowded = table["n"].to_numpy(), table["crowded"].to_numpy()
    found = [np.zeros((0, 3), dtype=np.int64)]
    whole = np.flatnonzero(~crowded)
    if len(whole):
        at = np.array(list(phrase_counts(words[:, whole], n[whole], LEAST_COUNT)), dtype=np.int64).reshape(-1, 3)
        found.append(np.column_stack([whole[at[:, 0]], at[:, 1:]]))
    parts = np.flatnonzero(crowded)
    for length in range(2, LONGEST + 1) if len(parts) else ():
        mark = words[0, parts]
        for k in range(1, length):
            mark = spans.mix(mark * U64(5) + words[k, parts])
        long_enough = words[length - 1, parts] != 0
        _, at, place = np.unique(mark[long_enough], return_index=True, return_inverse=True)
        counts = np.bincount(place, weights=n[parts][long_enough], minlength=len(at)).astype(np.int64)
        found.append(np.column_stack([parts[long_enough][at], np.full(len(at), length), counts]))
    row, length, counts = np.concatenate(found).T
    keys = [np.where(length > k, words[k][row], U64(0)).view(np.int64) for k in range(LONGEST)]
    return pa.table([*keys, counts], names=[*WORDS, "n"])


def _phrase(*words: Column | str) -> list[Column]:
    """The words of a phrase, filled up with zeros."""
    return [F.col(w) if isinstance(w, str) else w for w in words] + [F.lit(0).cast("long")] * (LONGEST - len(words))


def _parts(phrases: DataFrame, length: int, bounds: list[tuple[int, int]], *columns: Column) -> DataFrame:
    """A row for each of the given parts of all phrases of one length, in columns ``p1`` to ``p4``."""
    parts = F.array(*[F.struct(*[w.alias(f"p{k}") for k, w in enumerate(_phrase(*WORDS[a:b]), 1)]) for a, b in bounds])
    return phrases.where(F.col("length") == length).select(*columns, F.explode(parts).alias("part")).select("*", "part.*").drop("part")


def collocations(documents: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the number of occurrences of the phrase, ``l`` and ``r`` those of its two parts at the
    cut with the least score, and ``n`` that of all words of the language.  ``score`` is two
    million times ``a`` over ``l + r``, rounded down; ties go to the commoner phrase, then to the
    first by bytes.  Only A to Z are lower-cased, and no phrase crosses a punctuation mark or line
    end.  A phrase goes if one longer phrase has most of its occurrences.  A null text is empty, a
    null language ``und``; repeated rows count again; further columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(texts.mapInArrow(spans.over_texts(_count), "lang string, word string, key long, n long")
                    .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "phrase-words")
    words = counts.where("word IS NOT NULL")
    sums = words.groupBy("lang").agg(F.sum("n").alias("n"))
    flags = np.zeros(((1 << PAIR_BUCKET_BITS) // FLAGS_IN_ROW, FLAGS_IN_ROW), dtype=np.uint8)
    for row in pair_flags(counts.where("word IS NULL").select("key", "n")).collect():
        flags[row.part] = sum(np.unpackbits(np.frombuffer(bits, dtype=np.uint8)) for bits in (row.frequent, row.crowded))
    shared = spark.sparkContext.broadcast(flags.ravel())
    groups = (words.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1

    def suffix_rows(rows: pa.RecordBatch, block: spans.Block) -> Iterator[pa.RecordBatch]:
        _, keys, joined = _words(rows, block)
        suffixes, n = _suffixes(keys, joined, shared.value > 0)
        crowded = shared.value[_bucket(suffixes[0], suffixes[1])] > 1
        route = spans.mix(suffixes[0] * U64(3) + suffixes[1])
        route = np.where(crowded, spans.mix(route + suffixes[2] * U64(5) + suffixes[3]), route)
        yield pa.RecordBatch.from_arrays([pa.array((route % U64(groups)).astype(np.int64)), pa.array(crowded), *map(pa.array, suffixes.view(np.int64)), pa.array(n)],
                                         ["route", "crowded", *WORDS, "n"])

    columns = ", ".join(f"{w} long" for w in WORDS)
    phrases = stored(texts.mapInArrow(spans.over_texts(suffix_rows), f"route long, crowded boolean, {columns}, n long")
                     .groupBy("route").applyInArrow(_sorted_group, f"{columns}, n long")
                     .groupBy(WORDS).agg(F.sum("n").alias("a")).where(F.col("a") >= LEAST_COUNT)
                     .withColumn("length", sum((F.col(w) != 0).cast("int") for w in WORDS)), "phrases")

    common = words.where(F.col("n") >= LEAST_COUNT)
    occurrences = phrases.select(*WORDS, "a").unionByName(common.select(*[c.alias(w) for w, c in zip(WORDS, _phrase("key"))], F.col("n").alias("a")))

    def counted(side: str) -> tuple[DataFrame, list[str]]:
        names = [f"{side}{k}" for k in range(1, LONGEST + 1)]
        return occurrences.toDF(*names, side), names

    # Every cut of every phrase, with the counts of both parts.
    cuts = None
    for length in range(2, LONGEST + 1):
        cut = F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), *[c.alias(f"l{i}") for i, c in enumerate(_phrase(*WORDS[:k]), 1)],
                     *[c.alias(f"r{i}") for i, c in enumerate(_phrase(*WORDS[k:length]), 1)]) for k in range(1, length)]))
        rows = phrases.where(F.col("length") == length).select(*WORDS, "a", cut.alias("cut")).select(*WORDS, "a", "cut.*")
        cuts = rows if cuts is None else cuts.unionByName(rows)
    for side in "lr":
        other, names = counted(side)
        cuts = cuts.join(other, names).drop(*names)
    score = F.expr("CAST(2000000 AS DECIMAL(20, 0)) * a div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.groupBy(*WORDS, "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
              .select(*WORDS, "a", "least.score", "least.l", "least.r"))

    covers = None
    for length in range(3, LONGEST + 1):
        inner = [(a, b) for a in range(length) for b in range(a + 2, length + 1) if b - a < length]
        rows = _parts(phrases, length, inner, F.col("a").alias("longer"))
        covers = rows if covers is None else covers.unionByName(rows)
    covers = covers.groupBy([f"p{k}" for k in range(1, LONGEST + 1)]).agg(F.max("longer").alias("longer")).toDF(*WORDS, "longer")
    covered = F.expr(f"CAST(100 AS DECIMAL(20, 0)) * longer >= CAST({COVERED_PERCENT} AS DECIMAL(20, 0)) * a")
    kept = scored.join(covers, WORDS, "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")

    named = common.select("lang", "word", "key")
    kept = kept.join(named.toDF("lang", "text1", "w1"), "w1")
    # Parts of a language are cut first, so that no task orders all its phrases; ties stay until the phrases are spelt out.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64(*WORDS), F.lit(PREFILTER_PARTS))).orderBy(F.desc("score"), F.desc("a"))
    kept = kept.withColumn("place", F.rank().over(part)).where(F.col("place") <= top)
    for k in range(2, LONGEST + 1):
        kept = kept.join(named.select(F.col("word").alias(f"text{k}"), F.col("key").alias(f"w{k}")), f"w{k}", "left")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("phrase", F.concat_ws(" ", *[f"text{k}" for k in range(1, LONGEST + 1)]))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(F.broadcast(sums), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in the stored documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
