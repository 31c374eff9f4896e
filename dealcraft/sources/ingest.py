"""Listing ingest: declared schema, validation with quarantine, exact-repeat removal, partitioned write."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.session import output_path
from dealcraft.sources.tables import SPLITS, read_table

INGEST_COLUMNS = ["split", "item_id", "user_id", "region", "city", "parent_category_name", "category_name",
                  "param_1", "param_2", "param_3", "title", "description", "price", "item_seq_number",
                  "activation_date", "user_type", "image", "image_top_1", "deal_probability"]


def rejection_reason() -> F.Column:
    """The first rule a row breaks, or NULL for a valid row."""
    dp = F.col("deal_probability")
    return (F.when(F.col("item_id").isNull(), "item_id is null")
            .when(F.col("split").isNull(), "split is null")
            .when(F.col("activation_date").isNull(), "activation_date is null")
            .when(~F.col("split").isin(*SPLITS), "unknown split")
            .when(dp.isNotNull() & (F.col("split") != "train"), "label outside train")
            .when(dp.isNotNull() & ((dp < 0) | (dp > 1)), "label outside [0, 1]"))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct rows, quarantined distinct rows with ``reason``)."""
    checked = raw.select(*INGEST_COLUMNS).distinct().withColumn("reason", rejection_reason())
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def ingest_listings(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write valid listings partitioned by split and the quarantine beside them; return the stored listings.

    Both writes overwrite, so rerunning over the same input leaves the same tables.
    """
    valid, rejected = validate(raw)
    listings_path = os.path.join(out_dir, "listings")
    valid.write.mode("overwrite").partitionBy("split").parquet(listings_path)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return raw.sparkSession.read.parquet(listings_path).select(*INGEST_COLUMNS)


def listing_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw listing table; without ``out_dir`` the tables go under the shared checkpoint folder."""
    target = out_dir or output_path(spark, "listing_ingest")
    return ingest_listings(read_table(spark, data_dir, "ads"), target)


LISTING_INGEST_SQL = f"""
SELECT DISTINCT {", ".join(INGEST_COLUMNS)} FROM ads
WHERE item_id IS NOT NULL AND split IN ('train', 'test', 'train_active', 'test_active') AND activation_date IS NOT NULL
  AND (deal_probability IS NULL OR (split = 'train' AND deal_probability BETWEEN 0 AND 1))
"""
