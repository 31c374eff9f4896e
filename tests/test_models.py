import math

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from dealcraft.plans import models


def _regression_rows(n=60, d=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = x @ np.array([0.5, -1.0, 0.25, 2.0][:d]) + 0.3 + rng.normal(scale=0.1, size=n)
    return x, y


def test_gbm_kfold_training_rows_and_reports(spark, sf_tiny):
    import os
    import tempfile

    out_dir = tempfile.mkdtemp(prefix="kfold-")
    preds = models.gbm_kfold_training(spark, sf_tiny, rounds=5, out_dir=out_dir)
    ads = spark.read.parquet(f"{sf_tiny}/ads.parquet").where(F.col("split").isin("train", "test"))
    assert preds.count() == ads.select("split", "item_id").distinct().count()
    assert preds.where((F.col("split") == "test") & F.col("fold").isNotNull()).count() == 0
    assert preds.where((F.col("split") == "train") & F.col("fold").isNull()).count() == 0
    bounds = preds.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert 0.0 <= bounds.lo <= bounds.hi <= 1.0
    written = set(os.listdir(out_dir))
    assert {"fold_rmse", "importances"} <= written and any(n.startswith("gbm_kfold_") for n in written)
    assert spark.read.parquet(f"{out_dir}/fold_rmse").count() == 5


def test_held_out_ridge_never_sees_the_label_it_scores(spark):
    rows = [("train", f"t{i}", float(i == 3), Vectors.sparse(40, {i: 1.0})) for i in range(40)]
    rows.append(("test", "x", None, Vectors.sparse(40, {3: 1.0})))
    data = spark.createDataFrame(rows, ["split", "item_id", "label", "features"])
    got = {r.item_id: r.ridge_score for r in models.held_out_ridge(data, alpha=0.01).collect()}
    assert len(got) == 41
    assert abs(got["t3"]) < 1e-3 and got["x"] > 0.5
