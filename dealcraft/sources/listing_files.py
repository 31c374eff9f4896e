"""Raw listing CSV files, one file or folder per split, with texts that run over several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.sources.tables import SPLITS

FILE_SCHEMA = ("item_id string, user_id string, region string, city string, parent_category_name string, "
               "category_name string, param_1 string, param_2 string, param_3 string, title string, description string, "
               "price double, item_seq_number double, activation_date date, user_type string, image string, "
               "image_top_1 double")
LABEL_COLUMN = "deal_probability"


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per record of ``<folder>/<split>.csv`` for each split.

    Files have a header and quoted texts with doubled inner quotes; line breaks, backslashes and
    outer white space in a text stay.  Empty fields are NULL, quoted or not.  Only train files have
    the label column; it is NULL elsewhere.  A file with such texts can only be read from its start
    by one task, so large splits should come as a folder of several files.
    """
    out = None
    for split in SPLITS:
        schema = FILE_SCHEMA + (f", {LABEL_COLUMN} double" if split == "train" else "")
        rows = spark.read.csv(f"{folder}/{split}.csv", schema=schema, header=True, multiLine=True, quote='"', escape='"',
                              dateFormat="yyyy-MM-dd", mode="FAILFAST")
        texts = {name: F.nullif(F.col(name), F.lit("")) for name, kind in rows.dtypes if kind == "string"}
        rows = rows.withColumns(texts).select(F.lit(split).alias("split"), "*")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
