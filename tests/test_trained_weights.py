import math
import os

import numpy as np
from pyspark.sql import functions as F
from dealcraft.plans import models


def test_stored_network_beats_the_mean_label(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/ads.parquet").where("split = 'train' and deal_probability is not null") \
        .select("split", "item_id", F.col("deal_probability").alias("label")).distinct()
    scored = models.nn_batch_scoring(spark, data_dir).join(labels, ["split", "item_id"])
    row = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
                     F.stddev_pop("label").alias("constant"), F.count(F.lit(1)).alias("n")).first()
    assert row.n == labels.count() and row.rmse < row.constant
