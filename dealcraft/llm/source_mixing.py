"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words.  Its documents are taken whole times and
once more with an equal fractional chance; which ones get the extra copy is drawn so
that the sampled numbers of words and of documents equal their expectations: chances
move along directions that change neither total until all but two are 0 or 1.  This
runs in blocks of documents; what the blocks leave undecided is gathered into new
blocks until each source has one, and only its last two documents are rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.operators.ranking import row_number_by_range
from dealcraft.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_ROWS = 5000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the ``weights`` in turn and share the
    total size by them.  A target stops at ``max_repeats`` times its source's size; what
    is over goes to the others by weight.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
              .withColumn("is_null", F.col("source").isNull()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = cut_lineage(row_number_by_range(totals, [], ["is_null", "source"], "place", start=0)
                          .withColumns({"weight": weight, "most": F.col("source_size") * max_repeats}))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None  # words for each unit of weight
    capped = F.col("most") <= F.col("weight") * F.col("level")
    while level != before:
        full, free = sources.withColumn("level", F.lit(level)).agg(
            F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))).first()
        before, level = level, max(level, (total - (full or 0.0)) / free) if free else level
    return (sources.withColumn("target", F.least(F.col("most"), F.col("weight") * F.lit(level)))
            .select("source", "source_size", "n_docs", "target"))


def balance(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move ``chance`` to 0 or 1, keeping its sum and its sum weighted by ``size``.

    At most two values stay between 0 and 1.  ``land`` rounds these at random, keeping
    their expected number, and then makes up for the words that this adds or removes.
    """
    chance = np.clip(chance.astype(float), 0, 1)
    order = np.argsort(-size, kind="stable")
    values, sizes = chance[order].tolist(), size[order].tolist()
    draws = rng.random(len(values) + 2)
    active: list[int] = []
    step = 0
    for k in range(len(values)):
        if not 1e-9 < values[k] < 1 - 1e-9:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if move == (0, 0, 0):
            move = (1, -1, 0)
        up = min((1 - values[i]) / m if m > 0 else values[i] / -m for i, m in zip(active, move) if m)
        down = min(values[i] / m if m > 0 else (1 - values[i]) / -m for i, m in zip(active, move) if m)
        by = up if draws[step] * (up + down) < down else -down
        step += 1
        for i, m in zip(active, move):
            values[i] += by * m
        active = [i for i in active if 1e-9 < values[i] < 1 - 1e-9]
    if land and active:
        point, below = draws[-1], 0.0
        for i in active:  # systematic: one point for every whole unit of chance
            values[i], below = float(np.floor(below + values[i] - point) > np.floor(below - point)), below + values[i]
    out = np.empty(len(values))
    out[order] = [round(v) if not 1e-9 < v < 1 - 1e-9 else v for v in values]
    if land:
        _swap(out, size, float(out @ size - chance @ size), np.flatnonzero((chance > 1e-9) & (chance < 1 - 1e-9)))
    return out


def _swap(taken: np.ndarray, size: np.ndarray, excess: float, free: np.ndarray, rounds: int = 4) -> None:
    """Exchange taken for untaken documents among ``free`` whose sizes differ by about ``excess`` words."""
    for _ in range(rounds):
        inside, outside = free[taken[free] == 1], free[taken[free] == 0]
        if not len(inside) or not len(outside):
            return
        outside = outside[np.argsort(size[outside], kind="stable")]
        place = np.searchsorted(size[outside], size[inside] - excess)
        pairs = np.stack([np.clip(place + k, 0, len(outside) - 1) for k in (-1, 0)])
        rest = np.abs(excess - (size[inside] - size[outside[pairs]]))
        k, i = np.unravel_index(rest.argmin(), rest.shape)
        if rest[k, i] >= abs(excess):
            return
        drop, add = inside[i], outside[pairs[k, i]]
        taken[drop], taken[add] = 0, 1
        excess -= float(size[drop] - size[add])


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = 3.0,
                seed: int = 1) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``size`` (words; a null text has none), ``source_size``, ``target``
    and ``copies`` for each row.  Equal input gives equal output.  Further columns of the
    input are ignored; an empty table gives an empty result.
    """
    sizes = cut_lineage(documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, max_repeats))
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))).otherwise(0.0)
    s, t = sizes.alias("s"), targets.alias("t")
    open_rows = (s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
                 .select("doc_id", "s.source", "size", "source_size", "target", "n_docs", rate.alias("rate"))
                 .withColumns({"whole": F.floor(F.col("rate") + 1e-9), "chance": F.greatest(F.col("rate") - F.floor(F.col("rate") + 1e-9), F.lit(0.0))})
                 .drop("rate"))
    schema = open_rows.schema.add("final", "boolean")
    done, level = [], 0

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], kind="stable")
        last = bool(group["n_blocks"].iloc[0] == 1)
        rng = np.random.default_rng([seed, level, len(group), int(group["size"].sum())])
        chance = balance(group["chance"].to_numpy(), group["size"].to_numpy(), rng, last)
        return group.assign(chance=chance, final=last | (chance == 0) | (chance == 1))[schema.names]

    while True:
        blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
        spread = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), blocks)
        decided = cut_lineage(open_rows.withColumns({"n_blocks": blocks, "block": spread})
                              .groupBy("source", "block").applyInPandas(decide, schema))
        done.append(decided.where("final"))
        if most <= BLOCK_ROWS:
            break
        # Each block leaves two documents at most.
        most, level = 2 * -(-most // BLOCK_ROWS), level + 1
        left = F.when(F.col("n_docs") > BLOCK_ROWS, 2 * F.ceil(F.col("n_docs") / BLOCK_ROWS)).otherwise(F.col("n_docs"))
        open_rows = decided.where("NOT final").drop("final").withColumn("n_docs", left.cast("long"))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every stored document, beside its source's size and target."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target",
                                         (F.col("copies") * F.col("size")).cast("long").alias("taken"))
