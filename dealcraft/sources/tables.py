"""Declared schemas and readers for the input tables.

Every table is read with its declared schema so a malformed file fails at the
scan, and every reader returns a lazy DataFrame: callers select columns and
filter before anything runs, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS = ("train", "test", "train_active", "test_active")

# Split priority used when one row per item_id is wanted (labelled rows first).
SPLIT_PRIORITY = ("train", "train_active", "test", "test_active")

ADS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("parent_category_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("param_1", T.StringType()),
    T.StructField("param_2", T.StringType()),
    T.StructField("param_3", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("item_seq_number", T.DoubleType()),
    T.StructField("activation_date", T.DateType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("image_top_1", T.DoubleType()),
    T.StructField("deal_probability", T.DoubleType()),
    T.StructField("split", T.StringType()),
])

PERIODS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("activation_date", T.DateType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
])

AD_IMAGES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("file_bytes", T.LongType()),
])

MODEL_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("deal_probability", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

WORD_VECTOR_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

CITY_POPULATION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("population", T.DoubleType()),
])

AGGREGATE_SPECS_SCHEMA = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()),
    T.StructField("stat", T.StringType()),
])

SCHEMAS = {
    "ads": ADS_SCHEMA,
    "periods": PERIODS_SCHEMA,
    "ad_images": AD_IMAGES_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
    "word_vector_lines": WORD_VECTOR_LINES_SCHEMA,
    "city_population": CITY_POPULATION_SCHEMA,
    "aggregate_specs": AGGREGATE_SPECS_SCHEMA,
}

# Categorical listing columns; a NULL becomes this text before grouping or encoding.
MISSING = "missing"
CATEGORY_COLUMNS = ("region", "city", "parent_category_name", "category_name",
                    "user_type", "param_1", "param_2", "param_3")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (NaN in doubles becomes NULL)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
        if doubles:
            df = df.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c)
                             for c in df.columns])
    return df


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def listings(spark: SparkSession, data_dir: str, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Distinct listings: one row per (split, item_id) with the requested columns.

    Rows sharing (split, item_id) are copies, so keeping any one is exact.  The
    projection happens before the de-duplicating shuffle, so only the needed
    columns move.
    """
    wanted = ["split", "item_id"] + [c for c in columns if c not in ("split", "item_id")]
    ads = read_table(spark, data_dir, "ads").select(*wanted)
    return ads.dropDuplicates(["split", "item_id"])


def fill_missing(c: str, value: str = MISSING) -> Column:
    """Categorical NULL fill; the value is compared as exact text afterwards."""
    return F.coalesce(F.col(c), F.lit(value))


def with_filled_categories(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: fill_missing(c) for c in present})


def param_123(df: DataFrame) -> Column:
    """param_1, param_2, param_3 joined by one space after the NULL fill."""
    return F.concat_ws(" ", fill_missing("param_1"), fill_missing("param_2"), fill_missing("param_3"))
