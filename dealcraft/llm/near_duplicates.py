"""Groups of near-duplicate documents by order MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it occurred
before.  For each of several hash functions the few shingles with the least values are
joined in text order; texts of small edit distance agree in many of these sketches, and
texts with the same parts in another order do not.  Documents that share a sketch are
candidates; an alignment of the two shingle sequences within a band decides.

A set of similar documents usually surrounds one original, whose sketches are the
commonest.  Each candidate is first aligned with the document of its bucket whose
sketches are shared most; what stays apart is aligned with its neighbours in the
buckets, sorted by further sketches.  So most groups are found without their pairs.

All candidates that are still in different groups are then compared.  In large buckets,
such as those of a page template, these are only the pairs that deviate alike from the
document their bucket was aligned with.  Texts that deviate each in their own way are no
more similar to each other than to that document, so a template does not pair up its pages.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.components import connected_components
from dealcraft.llm.spans import U64
from dealcraft.llm.storage import stored

SHINGLE_WORDS = 5
SKETCHES = 24
SKETCH_SHINGLES = 4
#: Texts that are similar enough share about ten sketches; fewer than this many decides against them.
MIN_SHARED = 3
#: Buckets of more documents than this are split by rare shingles.
LARGE_BUCKET = 32
_SPREAD = np.random.default_rng(11).integers(0, 1 << 63, (2, SKETCHES), dtype=U64) | U64(1)


def labelled_shingles(block: spans.Block, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word ``n``-grams with their occurrence number, and bounds of each text's.

    Case is ignored.  A text of fewer words is one shingle; one without words has none.
    """
    words = spans.tokens(block)
    hashes = spans.span_hashes(block.data, words.start, words.end, spans.FOLDED_CODES)
    n_words = np.diff(words.at)
    grams, first = spans.ngrams(hashes, words.at, n)
    short = np.flatnonzero((n_words > 0) & (n_words < n))
    if len(short):
        whole = [spans.ngrams(hashes[words.at[i]:words.at[i + 1]], np.array([0, n_words[i]]), int(n_words[i]))[0][0]
                 for i in short]
        grams, first = np.concatenate([grams, np.array(whole, dtype=U64)]), np.concatenate([first, words.at[short]])
        order = np.argsort(first, kind="stable")
        grams, first = grams[order], first[order]
    at = np.searchsorted(first, words.at)
    doc = np.repeat(np.arange(block.size), np.diff(at))
    own = spans.within(grams, doc)
    again = np.flatnonzero(spans.repeated(own))
    if len(again):
        order = again[np.argsort(own[again], kind="stable")]
        new = np.concatenate([[True], own[order[1:]] != own[order[:-1]]])
        place = np.arange(len(order))
        number = place - np.maximum.accumulate(np.where(new, place, 0))
        grams = grams.copy()
        grams[order] = np.where(number == 0, grams[order], spans.mix(grams[order] + number.astype(U64)))
    return grams, at


def order_sketches(grams: np.ndarray, at: np.ndarray, keep: int = SKETCH_SHINGLES) -> np.ndarray:
    """One row of ``SKETCHES`` order MinHash values for each text; texts need a shingle."""
    count = np.diff(at)
    doc = np.repeat(np.arange(len(count)), count)
    top = np.iinfo(U64).max
    # About three times as many shingles as needed lie below this limit.
    share = np.minimum(1.0, 3.0 * keep / np.maximum(count, 1))
    limit = np.where(share >= 1, top, (share * 2.0 ** 63).astype(U64) * U64(2))
    limits = np.repeat(limit, count)
    out = np.zeros((len(count), SKETCHES), dtype=np.int64)
    for k, (flip, factor) in enumerate(_SPREAD.T):
        values = (grams ^ flip) * factor
        low = values <= limits
        few = np.bincount(doc[low], minlength=len(count)) < np.minimum(keep, count)
        if few.any():
            low |= few[doc]
        chosen = np.flatnonzero(low)
        chosen = chosen[np.lexsort((values[chosen], doc[chosen]))]
        first = np.searchsorted(doc[chosen], np.arange(len(count)))
        chosen = np.sort(chosen[np.arange(len(chosen)) - first[doc[chosen]] < keep])  # back to text order
        first = np.searchsorted(doc[chosen], np.arange(len(count)))
        place = np.arange(len(chosen)) - first[doc[chosen]]
        filled = np.flatnonzero(count)
        terms = spans.mix(grams[chosen] + U64(k)) * spans.mix((place + 1).astype(U64))
        out[filled, k] = spans.mix(np.add.reduceat(terms, first[filled])).view(np.int64) if len(filled) else 0
    return out


def aligned_similarity(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    """Share of shingles that an order-keeping alignment matches, of all different ones.

    Positions matched further apart than two texts of at least ``threshold`` similarity
    can shift lie outside the band.
    """
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    both = len(left) + len(right)
    least = threshold / (1 + threshold) * both  # matches that reach the threshold
    if len(i) < least - 1e-9:
        return len(i) / max(both - len(i), 1)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= max(len(left), len(right)) - least + 1]
    matched = len(j)
    if np.any(j[1:] < j[:-1]):
        tails: list[int] = []  # longest rising run of matched positions
        for p in j.tolist():
            k = bisect_left(tails, p)
            tails[k:k + 1] = [p]
        matched = len(tails)
    return matched / max(both - matched, 1)


def _shingle_lists(column: pa.Array) -> list[np.ndarray]:
    """The labelled shingles of each text."""
    return [grams[at[k]:at[k + 1]] for block in spans.blocks(column)
            for grams, at in [labelled_shingles(block)] for k in range(block.size)]


def _sketched(documents: DataFrame) -> DataFrame:
    """``doc_id``, a text fingerprint and the sketches of each document that has words."""
    def sketch(rows, block):
        grams, at = labelled_shingles(block)
        values = pa.array(order_sketches(grams, at).ravel())
        lists = pa.FixedSizeListArray.from_arrays(values, SKETCHES).cast(pa.list_(pa.int64()))
        found = pa.array(np.diff(at) > 0)
        yield pa.RecordBatch.from_arrays([rows.column(c) for c in ("doc_id", "t1", "t2")] + [lists],
                                         ["doc_id", "t1", "t2", "sketches"]).filter(found)

    return (documents.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("t1"),
                    F.xxhash64(F.lit(1), "text").alias("t2"), "text")
            .mapInArrow(spans.over_texts(sketch), "doc_id long, t1 long, t2 long, sketches array<long>"))


def _neighbours(rows: DataFrame) -> DataFrame:
    """Pairs of documents next to each other in a bucket, sorted by the two sketches that follow."""
    def pair(batches):
        bucket = doc = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, docs = batch.column("bucket").to_numpy(), batch.column("doc").to_numpy()
            if doc is not None:
                keys, docs = np.concatenate([[bucket], keys]), np.concatenate([[doc], docs])
            same = np.flatnonzero((keys[1:] == keys[:-1]) & (docs[1:] != docs[:-1]))
            bucket, doc = keys[-1], docs[-1]
            yield pa.RecordBatch.from_arrays([pa.array(docs[same]), pa.array(docs[same + 1])], ["a", "b"])

    order = ["bucket", "next", "later", "doc"]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select(order).repartitionByRange(n, *order).sortWithinPartitions(*order)
            .select("bucket", "doc").mapInArrow(pair, "a long, b long"))


def _across(rows: DataFrame, *key: str, where: Column | None = None) -> DataFrame:
    """Rows ``x`` and ``y`` of documents with the same ``key`` in different groups.

    One side of such a pair is outside the largest group of its key, so pairs within that
    group are never formed.
    """
    largest = (rows.groupBy(*key, "group").agg(F.count(F.lit(1)).alias("n")).groupBy(*key)
               .agg(F.max(F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select(*key, F.col("most.group").alias("largest")))
    outside = rows.join(largest, [*key]).where("group <> largest")
    apart = F.col("x.group") != F.col("y.group")
    return outside.alias("x").join(rows.alias("y"), [*key]).where(apart if where is None else apart & where)


def _deviations(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """What sets each document apart from a centre: shingles that only one of the two has.

    Returns the rows of ``crowded`` (``centre``, ``doc``, ``group``), one for each such
    shingle and one without a shingle, with the number of shingles of both texts and of
    those that differ.
    """
    names = ["centre", "doc", "group", "size", "centre_size", "differing", "shingle"]

    def differ(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                original, own = (_shingle_lists(part.column(name)) for name in ("original", "text"))
                found = [np.setxor1d(x, y, assume_unique=True) for x, y in zip(own, original)]
                counts = np.array([len(f) for f in found])
                each = np.arange(part.num_rows)
                at = pa.array(np.concatenate([each, np.repeat(each, counts)]))
                sizes = [pa.array(np.array(n, dtype=np.int64)).take(at)
                         for n in ([len(x) for x in own], [len(x) for x in original], counts)]
                shingles = pa.chunked_array([pa.nulls(part.num_rows, pa.int64()), pa.array(np.concatenate(found).view(np.int64))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(at) for c in names[:3]] + sizes + [shingles.combine_chunks()], names)

    return (crowded.join(texts.select(F.col("doc_id").alias("doc"), "text"), "doc")
            .join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("original")), "centre")
            .select("centre", "doc", "group", "text", "original")
            .mapInArrow(differ, ", ".join(f"{c} long" for c in names)))


def _deviating_alike(crowded: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``crowded`` documents in different groups that can reach ``threshold``.

    If a document is not similar to a centre, only documents that deviate from the centre in
    some of the same shingles can be more similar to it.  How many they must share follows
    from the sizes: so one of the shared ones is among the first few of each, from the rarest.
    Documents with the shingles of the centre in another order are compared with all that
    have nearly the same shingles.
    """
    share = (1 - threshold) / (1 + threshold)  # of the shingles of two similar texts, the most that may differ
    found = stored(_deviations(crowded, texts), "deviations")
    near = F.col("differing") <= share * (F.col("size") + F.col("centre_size"))
    unshared = F.when(near, (F.col("differing") + share * (F.col("size") - F.col("centre_size"))) / 2).otherwise(
        F.col("size") * (1 / threshold - 1))
    alike = found.where(F.col("shingle").isNull() & near).select("centre", "doc", "group")
    ordered = alike.where("doc = centre").select("centre", F.col("group").alias("centre_group"))
    reordered = alike.join(ordered, "centre").where("group <> centre_group")
    moved = (reordered.alias("x").join(alike.alias("y"), "centre").where("x.group <> y.group")
             .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")))
    between = (found.where("shingle IS NOT NULL").groupBy("centre", "shingle")
               .agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("centre", "shingle", "n"))
    # Shingles found in one group only come first in every document's order: they link nothing.
    own = Window.partitionBy("centre", "doc")
    first = stored(found.join(between, ["centre", "shingle"])
                   .withColumn("rank", F.col("differing") - F.count(F.lit(1)).over(own)
                               + F.row_number().over(own.orderBy("n", "shingle")))
                   .where(F.col("rank") <= unshared + 1 + 1e-9), "first-deviations")

    def early(one: str, other: str) -> Column:
        differ = share * (F.col("x.size") + F.col("y.size")) + F.col(f"{one}.differing") - F.col(f"{other}.differing")
        return F.col(f"{one}.rank") <= differ / 2 + 1 + 1e-9

    return (_across(first, "centre", "shingle", where=early("x", "y") & early("y", "x"))
            .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).unionByName(moved))


def _still_apart(shared: DataFrame, centre: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs of documents in a bucket that are in different groups and can be similar.

    Similar documents share at least ``MIN_SHARED`` buckets, so they still share one when each
    document leaves all but one of that many out, the largest ones.
    """
    largest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("n"), "bucket"))
    rows = (shared.withColumn("largest", largest).where(F.col("largest") >= MIN_SHARED)
            .join(groups, F.col("doc") == F.col("node"), "left")
            .select("bucket", "n", "doc", F.coalesce("component", "doc").alias("group")))
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rows = stored(rows.join(mixed.select("bucket"), "bucket"), "mixed-buckets")
    crowded = rows.where(F.col("n") > LARGE_BUCKET).join(centre, "bucket").select("centre", "doc", "group").distinct()
    return (_across(rows.where(F.col("n") <= LARGE_BUCKET), "bucket").select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
            .unionByName(_deviating_alike(crowded, texts, threshold)))


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` whose texts align."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    left, right = (sketches.select(F.col("doc").alias(c), F.col("sketches").alias(f"s_{c}")) for c in "ab")
    shared = F.aggregate(F.zip_with("s_a", "s_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    likely = pairs.join(left, "a").join(right, "b").where(shared >= MIN_SHARED).select("a", "b")

    def align(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                sides = [_shingle_lists(part.column(name)) for name in ("text_a", "text_b")]
                for k, (x, y) in enumerate(zip(*sides)):
                    keep[low + k] = aligned_similarity(x, y, threshold) >= threshold
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    text_a, text_b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return likely.join(text_a, "a").join(text_b, "b").mapInArrow(align, "a long, b long")


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of each row: the smallest document number of its group.

    Documents whose texts align to a similarity of ``threshold`` or more are linked, and
    groups are what links connect.  Equal texts belong together.  Texts without words, and
    rows without a document number, are in no group: their ``group_id`` is their ``doc_id``.
    Rows that repeat a document number count as that document.
    """
    sketched = stored(_sketched(documents), "sketches")
    equal = stored(sketched.groupBy("t1", "t2").agg(F.min("doc_id").alias("doc"), F.first("sketches").alias("sketches")),
                   "texts")
    rows = (equal.select("doc", F.posexplode("sketches").alias("k", "bucket"), "sketches")
            .select("bucket", "doc", F.element_at("sketches", (F.col("k") + 1) % SKETCHES + 1).alias("next"),
                    F.element_at("sketches", (F.col("k") + 2) % SKETCHES + 1).alias("later")))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(rows.join(sizes, "bucket"), "shared-sketches")
    weight = shared.groupBy("doc").agg(F.sum("n").alias("weight"))
    centre = (shared.join(weight, "doc").groupBy("bucket")
              .agg(F.max(F.struct("weight", (-F.col("doc")).alias("low"))).alias("most"))
              .select("bucket", (-F.col("most.low")).alias("centre")))
    to_centre = shared.join(centre, "bucket").select(F.col("doc").alias("a"), F.col("centre").alias("b"))
    involved = shared.select("doc").distinct()
    texts = stored(documents.select(F.col("doc_id").cast("long"), "text")
                   .join(involved, F.col("doc_id") == F.col("doc"), "left_semi").dropDuplicates(["doc_id"]), "involved-texts")
    sketches = equal.join(involved, "doc", "left_semi").dropDuplicates(["doc"])
    links = stored(_similar(to_centre, sketches, texts, threshold), "links")
    groups = connected_components(links)
    near = _neighbours(shared).distinct()
    for side in "ab":
        near = near.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"c_{side}")), side, "left")
    apart = near.where(F.coalesce("c_a", "a") != F.coalesce("c_b", "b")).select("a", "b")
    links = links.unionByName(stored(_similar(apart, sketches, texts, threshold), "neighbour-links"))
    rest = _still_apart(shared, centre, connected_components(links), texts, threshold)
    links = links.unionByName(_similar(rest, sketches, texts, threshold))
    # Repeated document numbers with different texts still are one document.
    same = sketched.join(equal.select("t1", "t2", "doc"), ["t1", "t2"]).select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    members = connected_components(links.unionByName(same.where("a <> b")))
    return (documents.select(F.col("doc_id").cast("long")).join(members, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
