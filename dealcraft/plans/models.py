"""Model jobs: text ridge and SVD features, boosted-tree folds, seeds, early stopping and importances."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.functions import text as X
from dealcraft.operators import lattice as L
from dealcraft.operators import models as M
from dealcraft.operators.blend import rmse
from dealcraft.operators.factors import TOLERANCE, projections, singular_vectors
from dealcraft.operators.grouping import fill_by_group_mean
from dealcraft.operators.scaling import clip
from dealcraft.operators.specs import Spec
from dealcraft.plans.lattices import DISTINCT_KEYS, LATTICE_KEYS, lattice_listings
from dealcraft.plans.sequences import EXPORT_CODE_COLUMNS, SEQUENCE_LENGTH, token_sequence_export
from dealcraft.plans.text import corpus_counts, description_word_terms, document_terms, tfidf_weights, top_terms
from dealcraft.plans.transforms import _unit_hash, assign_folds, coded_listings
from dealcraft.sources.blocks import load_artifact, save_artifact
from dealcraft.sources.predictions import write_submission
from dealcraft.sources.tables import listings
from dealcraft.sources.weights import stored_weights
from dealcraft.session import cut_lineage, output_path, scratch_path

KEY = ["split", "item_id"]


# ---------------------------------------------------------------- text features

def description_tfidf_vectors(docs: DataFrame, max_features: int = 17000) -> tuple[DataFrame, DataFrame]:
    """Description word TF-IDF rows (split, item_id, label, features) as sparse vectors, and their vocabulary.

    The vocabulary (term, term_index, ...) is fitted once and stored, for the weights and for the numbering.
    """
    tf = description_word_terms(docs)
    vocab = cut_lineage(top_terms(corpus_counts(tf), max_features))
    weights = tfidf_weights(tf, docs, max_features, vocab).join(F.broadcast(vocab.select("term", "term_index")), "term")
    size = max(vocab.count(), 1)  # vocabulary size: one number, at most max_features
    vecs = M.sparse_rows(docs, weights, KEY, "term_index", "weight", size)
    labelled = docs.select(*KEY, F.col("deal_probability").alias("label")).join(vecs, KEY)
    return cut_lineage(labelled), vocab


def tfidf_ridge_feature(spark: SparkSession, data_dir: str, alpha: float = 30.0) -> DataFrame:
    """Ridge regression of the label on description TF-IDF, fitted on train; its prediction for every listing."""
    data, _ = description_tfidf_vectors(listings(spark, data_dir, ["description", "deal_probability"]))
    model = M.fit_ridge(data.where(F.col("split") == "train"), "features", "label", alpha)
    return model.transform(data).select(*KEY, F.col("prediction").alias("ridge_score"))


def held_out_ridge(data: DataFrame, k: int = 5, alpha: float = 30.0) -> DataFrame:
    """(split, item_id, ridge_score) from ``k`` ridge models, none of which has seen the train listing that it scores.

    ``data`` comes from ``description_tfidf_vectors``.  The folds are those of ``assign_folds``; listings outside train get the mean.
    """
    train = assign_folds(data.where(F.col("split") == "train"), k)
    # A feature for trees needs no more than a rough solution.
    ridge = M.ridge(train, "features", "label", alpha, max_iter=20, tol=1e-4)
    held_out, rest, _ = M.kfold_predictions(train, data.where(F.col("split") != "train"), KEY, "fold", k, lambda fold: ridge)
    return held_out.drop("fold").unionByName(rest).withColumnRenamed("prediction", "ridge_score")


def half_ridge_feature(spark: SparkSession, data_dir: str, alpha: float = 5.0, seed: int = 7) -> DataFrame:
    """Mean prediction of two ridge models, each fitted on one half of train (halves by a seeded hash of item_id)."""
    data, _ = description_tfidf_vectors(listings(spark, data_dir, ["description", "deal_probability"]))
    train = data.where(F.col("split") == "train").withColumn("__half", (_unit_hash(seed) < 0.5))
    preds = []
    for half in (True, False):
        model = M.fit_ridge(train.where(F.col("__half") == half), "features", "label", alpha)
        preds.append(model.transform(data).select(*KEY, F.col("prediction").alias(f"__p{int(half)}")))
    return preds[0].join(preds[1], KEY).select(*KEY, ((F.col("__p0") + F.col("__p1")) / 2).alias("half_ridge"))


def tfidf_svd_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projections of every listing's title word TF-IDF row on the top ``k`` right singular vectors."""
    return title_components(listings(spark, data_dir, ["title"]), k)


def title_components(docs: DataFrame, k: int = 10, tolerance: float = TOLERANCE) -> DataFrame:
    weights = cut_lineage(tfidf_weights(document_terms(docs, X.with_bigrams(X.tokens(X.text_or_empty("title"), 1))), docs, None))
    vectors, _ = singular_vectors(weights, KEY, "term", "weight", k, tolerance=tolerance)
    return projections(docs, weights, KEY, "term", "weight", vectors, k)


# ---------------------------------------------------------------- boosted trees

GBM_FEATURES = ["price", "item_seq_number", "image_top_1", "region_code", "city_code", "parent_category_code",
                "category_code", "user_type_code", "param_1_code", "weekday"]


def gbm_table(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2018) -> DataFrame:
    """Train and test listings with the dense feature vector, label and fold, checkpointed for repeated fits."""
    coded = coded_listings(spark, data_dir, ("price", "item_seq_number", "image_top_1", "activation_date",
                                             "deal_probability"))
    t = coded.where(F.col("split").isin("train", "test")) \
        .withColumn("weekday", F.weekday("activation_date")) \
        .withColumnRenamed("deal_probability", "label")
    t = M.assemble(t, GBM_FEATURES).select(*KEY, "label", "features")
    return cut_lineage(assign_folds(t, k, seed))


def kfold_trees(data: DataFrame, k: int, rounds: int, seed: int = 0) -> tuple[DataFrame, list]:
    """Predictions (split, item_id, fold, prediction) of k boosted-tree models, clipped to [0, 1], and the models.

    Train listings get the prediction of the model that did not see their fold, test listings the mean of all.
    """
    oof, scored, models = M.kfold_predictions(data.where(F.col("split") == "train"), data.where(F.col("split") == "test"),
                                              KEY, "fold", k, lambda f: M.gbt(seed=seed + f, rounds=rounds), "label")
    preds = oof.select(*KEY, F.col("fold").cast("int"), clip(F.col("prediction"), 0.0, 1.0).alias("prediction")) \
        .unionByName(scored.select(*KEY, F.lit(None).cast("int").alias("fold"),
                                   clip(F.col("prediction"), 0.0, 1.0).alias("prediction")))
    return preds, models


def write_reports(preds: DataFrame, labels: DataFrame, importance: DataFrame, out_dir: str, model: str) -> DataFrame:
    """Write the reports on fold predictions (split, item_id, fold, prediction) under ``out_dir`` and return the predictions.

    These are the RMSE per fold (``fold_rmse``), the features' importances per fold (``importances``) and the test
    predictions as a submission file.  The predictions are materialised once, so nothing is refitted or rescored.
    """
    preds = cut_lineage(preds)
    labelled = preds.join(labels.where(F.col("label").isNotNull()).select(*KEY, "label"), KEY)
    rmse(labelled.where(F.col("fold").isNotNull()), "label", "prediction", ["fold"]) \
        .write.mode("overwrite").parquet(f"{out_dir}/fold_rmse")
    importance.write.mode("overwrite").parquet(f"{out_dir}/importances")
    write_submission(preds.where(F.col("split") == "test").select("item_id", F.col("prediction").alias("deal_probability")),
                     out_dir, model)
    return preds


def gbm_kfold_training(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 40,
                       out_dir: str | None = None) -> DataFrame:
    """Five-fold boosted trees: out-of-fold predictions for train, fold-mean predictions for test.

    The reports of ``write_reports`` go to ``out_dir`` (default: a fresh folder in the shared checkpoint directory).
    """
    data = gbm_table(spark, data_dir, k)
    preds, models = kfold_trees(data, k, rounds)
    return write_reports(preds, data, importances(models, M.feature_names(spark, GBM_FEATURES)),
                         out_dir or scratch_path(spark, "gbm-kfold"), "gbm_kfold")


def importances(models, names: DataFrame) -> DataFrame:
    out = None
    for f, m in enumerate(models):
        d = M.tree_importances(m, names).withColumn("fold", F.lit(f))
        out = d if out is None else out.unionByName(d)
    return out.select("fold", "feature", "split_count", "gain")


def tree_feature_importance(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 40) -> DataFrame:
    """Split count and total gain of each feature in each fold's boosted-tree model."""
    _, models = kfold_trees(gbm_table(spark, data_dir, k), k, rounds)
    return importances(models, M.feature_names(spark, GBM_FEATURES))


def gbm_seed_ensemble(spark: SparkSession, data_dir: str, seeds=(0, 1, 2, 3, 4), rounds: int = 40) -> DataFrame:
    """Boosted trees fitted on all train listings with several seeds; arithmetic and geometric test blends."""
    data = gbm_table(spark, data_dir)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = data.where(F.col("split") == "test")
    preds = None
    for s in seeds:
        p = M.gbt(seed=s, rounds=rounds).fit(train).transform(test).select("item_id", "prediction")
        preds = p if preds is None else preds.unionByName(p)
    return preds.groupBy("item_id").agg(
        clip(F.avg("prediction"), 0.0, 1.0).alias("mean_prediction"),
        F.exp(F.avg(F.log(clip(F.col("prediction"), 1e-7, 1.0)))).alias("geo_prediction"))


def gbm_early_stopping(spark: SparkSession, data_dir: str, k: int = 5, first_rounds: int = 75,
                       patience: int = 50, factor: float = 1.1, rate: float = 0.3,
                       least_gain: float = 1e-4) -> DataFrame:
    """Best round per fold by validation RMSE (patience ``patience``), then a refit on all train with ``factor`` x the mean.

    A fit that is still improving within its last ``patience`` rounds is repeated with twice as many.  Only a loss
    lower by the share ``least_gain`` is an improvement; losses are positive, so their number is bounded.
    One row per fold (stage 'fold') and one for the refit (stage 'refit', RMSE on train).
    """
    data = gbm_table(spark, data_dir, k)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    rows = []
    for f in range(k):
        rounds = first_rounds
        while True:
            model = M.gbt(seed=f, rounds=rounds, rate=rate).fit(train.where(F.col("fold") != f))
            losses = [math.sqrt(v) for v in model.evaluateEachIteration(train.where(F.col("fold") == f), "squared")]
            best, loss = M.best_round(losses, patience, least_gain)
            if len(losses) - best >= patience:
                break
            rounds *= 2
        rows.append(("fold", f, best, loss))
    refit_rounds = math.ceil(factor * sum(r[2] for r in rows) / len(rows))
    refit = M.gbt(seed=k, rounds=refit_rounds, rate=rate).fit(train)
    train_rmse = rmse(refit.transform(train), "label", "prediction").first()["rmse"]
    rows.append(("refit", None, refit_rounds, train_rmse))
    return spark.createDataFrame(rows, "stage string, fold int, rounds int, rmse double")


def out_of_fold_predictions(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 30) -> DataFrame:
    """Out-of-fold boosted-tree predictions for train and fold-mean predictions for test, as a stacking feature."""
    coded = coded_listings(spark, data_dir, ("price", "item_seq_number", "deal_probability"))
    coded = fill_by_group_mean(coded, "price", ["split"]).withColumn("log_price", F.log(F.col("price") + 0.001))
    cols = ["log_price", "item_seq_number", "region_code", "city_code", "parent_category_code", "category_code",
            "user_type_code", "param_1_code", "param_123_code"]
    t = M.assemble(coded.where(F.col("split").isin("train", "test")), cols) \
        .select(*KEY, F.col("deal_probability").alias("label"), "features")
    t = cut_lineage(assign_folds(t, k, 99))
    oof, scored, _ = M.kfold_predictions(t.where(F.col("split") == "train"), t.where(F.col("split") == "test"),
                                         KEY, "fold", k, lambda f: M.gbt(seed=f, rounds=rounds), "label")
    return oof.select(*KEY, F.col("prediction").alias("oof")).unionByName(
        scored.select(*KEY, F.col("prediction").alias("oof")))


# ---------------------------------------------------------------- neural network scoring

NETWORK_CATEGORIES = ("region", "parent_category_name", "category_name", "user_type")


def nn_batch_scoring(spark: SparkSession, data_dir: str, make_model=None, batch_size: int = 1024) -> DataFrame:
    """Score every listing with a trained network, clipped to [0, 1].

    By default this is the stored listing network, which takes ln(1 + price), the
    listing's categories and the words of its title.  A caller's own network gets the
    exported rows instead: ``make_model`` returns a function of (tokens, codes) NumPy
    batches, 100 word ids and the category codes of each listing.
    """
    if make_model is None:
        network = M.NamedInputNetwork(stored_weights(spark, data_dir, "listing_net")["listing_net"])
        words = F.transform(F.array_distinct(X.index_words(X.text_or_empty("title"))), lambda w: F.concat(F.lit("word="), w))
        categories = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in NETWORK_CATEGORIES]))
        rows = listings(spark, data_dir, [*NETWORK_CATEGORIES, "title", "price"]).select(
            *KEY, F.coalesce(F.log1p("price"), F.lit(0.0)).alias("log_price"), F.concat(categories, words).alias("present"))
        score = M.score_named_inputs(network, ["log_price"], "present")
        return rows.select(*KEY, clip(score, 0.0, 1.0).alias("prediction"))
    export = token_sequence_export(spark, data_dir)
    scored = M.score_batches(export, make_model, ["tokens", "codes"], [[SEQUENCE_LENGTH], [len(EXPORT_CODE_COLUMNS)]],
                             batch_size=batch_size)
    return scored.select(*KEY, "prediction")


# ---------------------------------------------------------------- aggregate feature search

LATTICE_STATS = ("count", "mean", "median", "var")


def lattice_specifications() -> list[Spec]:
    """Every aggregate of the price, count and distinct lattices, in the order of ``lattice_vectors``."""
    stats = [Spec(s, None if stat == "count" else "price", stat)
             for s in sorted(L.key_sets(LATTICE_KEYS), key=L.key_set_name) for stat in LATTICE_STATS]
    pairs = [(s, t) for s in L.key_sets(DISTINCT_KEYS) for t in DISTINCT_KEYS if t not in s]
    return stats + [Spec(s, t, "nunique") for s, t in sorted(pairs, key=lambda p: (L.key_set_name(p[0]), p[1]))]


def lattice_vectors(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(split, item_id, features): all lattice aggregates over ``rows`` for the ``wanted`` ones of them."""
    sets = L.key_sets(LATTICE_KEYS)
    cells = L.number_keys(rows, LATTICE_KEYS)
    distinct = L.distinct_table(cells, DISTINCT_KEYS, L.key_sets(DISTINCT_KEYS))
    table = L.statistics_table(cells, "price", sets).join(distinct, ["__set", *cells.packed], "left")
    values, counts = (F.array(*[F.col(c).cast("double") for c in names])
                      for names in (("__n", "mean", "median", "var"), sorted(DISTINCT_KEYS)))
    table = table.select("__set", *cells.packed, values.alias("stats"), F.array_compact(counts).alias("distinct"))
    found = L.attach_lattice(cells.only(wanted, KEY), KEY, sets, table).groupBy(*KEY) \
        .agg(F.array_sort(F.collect_list(F.struct("key_set", "stats", "distinct"))).alias("sets"))
    features = F.concat(F.flatten(F.transform("sets", lambda s: s["stats"])), F.flatten(F.transform("sets", lambda s: s["distinct"])))
    # Trees split a missing statistic off as a value of its own.
    filled = F.transform(features, lambda x: F.coalesce(x, F.lit(-999.0)))
    return found.select(*KEY, array_to_vector(filled).alias("features"))


def aggregate_importances(spark: SparkSession, data_dir: str, rounds: int = 30) -> DataFrame:
    """(feature, keys, target, stat, split_count, gain) of every lattice aggregate in boosted trees fitted on train.

    The aggregates are those that ``golden_aggregate_features`` can replay: group sizes, mean,
    median and variance of the filled price, and distinct values of the other keys.
    """
    rows = fill_by_group_mean(lattice_listings(spark, data_dir, ("price", "deal_probability")), "price", ["split"])
    train = rows.where((F.col("split") == "train") & F.col("deal_probability").isNotNull())
    table = train.select(*KEY, F.col("deal_probability").alias("label")).join(lattice_vectors(rows, train), KEY)
    specs = lattice_specifications()
    names = [s.name(LATTICE_KEYS) for s in specs]
    model = M.gbt(seed=0, rounds=rounds, depth=4, rate=0.05, min_share=0.005).fit(cut_lineage(table))
    meaning = spark.createDataFrame([(n, list(s.keys), s.target, s.stat) for n, s in zip(names, specs)],
                                    "feature string, keys array<string>, target string, stat string")
    return meaning.join(M.tree_importances(model, M.feature_names(spark, names)), "feature")


def importance_feature_selection(spark: SparkSession, data_dir: str, k: int = 20, rounds: int = 30) -> DataFrame:
    """Aggregate features ranked by gain and by split count; kept when in the top ``k`` of either."""
    ranked = M.top_k_union(aggregate_importances(spark, data_dir, rounds), k, ["gain", "split_count"])
    return ranked.select("feature", "gain", "split_count", F.col("gain_rank").cast("int"),
                         F.col("split_count_rank").cast("int"), "kept")


def golden_feature_search(spark: SparkSession, data_dir: str, k: int = 20, out_path: str | None = None,
                          rounds: int = 30) -> DataFrame:
    """The aggregate specifications worth replaying: the top ``k`` by gain or split count, as (keys, target, stat)."""
    ranked = M.top_k_union(aggregate_importances(spark, data_dir, rounds), k, ["gain", "split_count"]).where("kept")
    out_path = out_path or output_path(spark, "golden_specifications")
    save_artifact(ranked.select("keys", "target", "stat", "gain", "split_count"), out_path)
    return load_artifact(spark, out_path)
