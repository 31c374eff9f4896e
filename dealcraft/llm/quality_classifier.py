"""Quality classifier: boosted trees on document statistics.

Trees are grown on histograms of binned statistics of a bounded sample of labelled
documents.  A fitted model is three arrays holding complete binary trees level by
level, so a block of documents walks down all trees in a few numpy steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.statistics import features

FOLDS = 5


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node, ``leaf`` values by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row of statistics."""
        margin = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 5.0, min_weight: float = 2.0) -> Trees:
    """Fit boosted trees for 0/1 ``labels`` with the logistic loss.

    A node without a split of positive gain sends all rows left.  Without rows the
    model gives 0.5; with one class only, a constant near that class.
    """
    n, width = rows.shape
    inner = 2 ** depth - 1
    prior = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    trees = Trees(np.zeros((n_trees, inner), dtype=np.int64), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, inner + 1)), prior)
    if n == 0:
        return trees
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)])
    margin = np.full(n, prior)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, 2 ** level
            best = np.full(wide, 1e-9)
            for f in range(width):
                cell = (node - first) * bins + binned[f]
                slopes = np.bincount(cell, weights=slope, minlength=wide * bins).reshape(wide, bins)
                weights = np.bincount(cell, weights=weight, minlength=wide * bins).reshape(wide, bins)
                left_s, left_w = np.cumsum(slopes, axis=1), np.cumsum(weights, axis=1)
                right_s, right_w = left_s[:, -1:] - left_s, left_w[:, -1:] - left_w
                gain = (left_s ** 2 / (left_w + penalty) + right_s ** 2 / (right_w + penalty)
                        - left_s[:, -1:] ** 2 / (left_w[:, -1:] + penalty))
                gain[(left_w < min_weight) | (right_w < min_weight)] = 0
                gain = gain[:, :len(edges[f])]
                cut = gain.argmax(axis=1)
                top = gain[np.arange(wide), cut]
                for k in np.flatnonzero(top > best):
                    best[k] = top[k]
                    trees.feature[tree, first + k], trees.threshold[tree, first + k] = f, edges[f][cut[k]]
            node = 2 * node + 1 + (rows[np.arange(n), trees.feature[tree, node]] > trees.threshold[tree, node])
        leaf = node - inner
        trees.leaf[tree] = rate * (np.bincount(leaf, weights=slope, minlength=inner + 1)
                                   / (np.bincount(leaf, weights=weight, minlength=inner + 1) + penalty))
        margin += trees.leaf[tree, leaf]
    return trees


def fold(doc_id: str = "doc_id"):
    """Fold 0 to 4 of a document, from a checksum of its number; fold 0 is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def fit_classifier(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on labelled documents outside the held-out fold, at most ``max_rows``, chosen by a hash.

    Labels and document numbers that are null are left out; of several labels of a
    document the largest counts.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(fold() != 0)
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def describe(rows, block):
        stats = features(block)
        flat = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), flat], ["doc_id", "label", "stats"])

    sample = (documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "label", "text")
              .mapInArrow(spans.over_texts(describe), "doc_id long, label double, stats array<float>")
              .toPandas().sort_values(["doc_id"], kind="stable"))
    if sample.empty:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.stack(sample["stats"]).astype(np.float64), sample["label"].to_numpy())


def classify(documents: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (0 or 1) to each row; null text counts as empty.

    Columns of the input with these names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("score", "predicted")]

    def judge(rows, block):
        chance = model.probability(features(block).astype(np.float64))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(chance), pa.array((chance >= threshold).astype(np.int32))],
            [*rows.schema.names, "score", "predicted"])

    schema = documents.select(kept).schema.add("score", "double").add("predicted", "integer")
    return documents.select(kept).mapInArrow(spans.over_texts(judge), schema)


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every stored document, learnt from the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_classifier(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return classify(documents, model).select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")
