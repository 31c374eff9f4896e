"""Per-listing column transforms: imputation, logs, scaling, codes, dates, folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.operators import scaling as S
from dealcraft.operators.grouping import fill_by_group_mean
from dealcraft.operators.ranking import row_number_by_range
from dealcraft.session import output_path
from dealcraft.sources.blocks import write_block
from dealcraft.sources.tables import SPLIT_PRIORITY, fill_missing, listings, param_123, read_table

KEY = ["split", "item_id"]


def price_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prices filled with their split's mean price, and ln(price + 0.001)."""
    return filled_prices(listings(spark, data_dir, ["price"]))


def filled_prices(rows: DataFrame) -> DataFrame:
    filled = fill_by_group_mean(rows.select(*KEY, "price"), "price", ["split"], "price_filled")
    return filled.select(*KEY, "price_filled", S.log_offset(F.col("price_filled")).alias("log_price"))


def count_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the count-like columns."""
    return logged_counts(listings(spark, data_dir, ["item_seq_number", "image_top_1"]))


def logged_counts(rows: DataFrame) -> DataFrame:
    return rows.select(*KEY, S.log1p_safe(F.col("item_seq_number")).alias("log_item_seq"),
                       S.log1p_safe(F.col("image_top_1")).alias("log_image_top_1"))


SCALED_COLUMNS = ["price", "item_seq_number", "image_top_1"]


def standard_scale_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the numeric columns within each split (population deviation)."""
    base = listings(spark, data_dir, SCALED_COLUMNS)
    scaled = S.standard_scale(base, SCALED_COLUMNS, by=["split"])
    return scaled.select(*KEY, *[f"{c}_z" for c in SCALED_COLUMNS])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-like columns scaled to [0, 1] over all listings."""
    cols = ["item_seq_number", "image_top_1"]
    scaled = S.minmax_scale(listings(spark, data_dir, cols), cols)
    return scaled.select(*KEY, *[f"{c}_mm" for c in cols])


CODE_COLUMNS = {"region": "region_code", "city": "city_code", "parent_category_name": "parent_category_code",
                "category_name": "category_code", "user_type": "user_type_code", "param_1": "param_1_code",
                "param_123": "param_123_code"}


def coded_listings(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct listings with zero-based label codes of the categorical columns (fitted on all splits)."""
    base = listings(spark, data_dir, ["region", "city", "parent_category_name", "category_name", "user_type",
                                      "param_1", "param_2", "param_3", *extra])
    return with_codes(base, extra)


def with_codes(base: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    filled = base.select(*KEY, *[fill_missing(c).alias(c) for c in
                                 ("region", "city", "parent_category_name", "category_name", "user_type", "param_1")],
                         param_123(base).alias("param_123"), *extra)
    codes = S.fit_label_codes(filled, list(CODE_COLUMNS))
    return S.apply_label_codes(filled, codes, CODE_COLUMNS)


def category_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code of every categorical value in code-point order."""
    return coded_listings(spark, data_dir).select(*KEY, *CODE_COLUMNS.values())


ONE_HOT_COLUMNS = ["region", "city", "parent_category_name", "category_name", "user_type", "param_1"]


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """(listing, column=value) indicator terms for values seen in train."""
    base = listings(spark, data_dir, ONE_HOT_COLUMNS)
    pairs = base.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), fill_missing(c).alias("value")) for c in ONE_HOT_COLUMNS])))
    vocab = pairs.where(F.col("split") == "train").select("column", "value").distinct()
    kept = pairs.join(vocab, ["column", "value"], "left_semi")
    return kept.select(*KEY, F.concat(F.col("column"), F.lit("="), F.col("value")).alias("term"),
                       F.lit(1.0).alias("value"))


def activation_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0), ISO week, day of month and day of year."""
    return date_parts(listings(spark, data_dir, ["activation_date"]))


def date_parts(rows: DataFrame) -> DataFrame:
    d = F.col("activation_date")
    return rows.select(*KEY, F.weekday(d).alias("weekday"), F.weekofyear(d).alias("iso_week"),
                       F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"))


def time_split_validation(spark: SparkSession, data_dir: str, cutoff: str = "2017-03-26") -> DataFrame:
    """Train listings marked 'fit' up to the cut-off date and 'valid' after it."""
    base = listings(spark, data_dir, ["activation_date"]).where(F.col("split") == "train")
    cut = F.lit(dt.date.fromisoformat(cutoff))
    return base.select("item_id", "activation_date",
                       F.when(F.col("activation_date") <= cut, "fit").otherwise("valid").alias("role"))


def _unit_hash(seed: int):
    """A value in [0, 1) that depends only on item_id and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("item_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def listing_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Deterministic random validation flag for train listings."""
    base = listings(spark, data_dir).where(F.col("split") == "train")
    return base.select("item_id", (_unit_hash(seed) < F.lit(fraction)).alias("is_valid"))


def assign_folds(df: DataFrame, k: int = 5, seed: int = 2018, out: str = "fold") -> DataFrame:
    """Shuffled fold number 0..k-1 from a seeded hash of item_id."""
    return df.withColumn(out, F.floor(_unit_hash(seed) * k).cast("int"))


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2018) -> DataFrame:
    """Each train listing's cross-validation fold."""
    base = listings(spark, data_dir).where(F.col("split") == "train")
    return assign_folds(base, k, seed).select("item_id", "fold")


NARROWED_COLUMNS = ["price", "item_seq_number", "image_top_1", "deal_probability"]


def schema_narrowing(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Range of each numeric listing column and the narrowest type holding it.

    The listings are stored with these types, partitioned by split, in ``out_path`` or the session's output folder.
    """
    ads = read_table(spark, data_dir, "ads")
    report = S.narrowing_report(ads, NARROWED_COLUMNS)
    write_block(S.apply_narrowing(ads, report.collect()), out_path or output_path(spark, "narrowed_listings"))
    return report


def seller_occurrence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each listing among its seller's listings by activation date, split, item_id."""
    base = listings(spark, data_dir, ["user_id", "activation_date"])
    ranked = row_number_by_range(base, ["user_id"], ["activation_date", "split", "item_id"], "occurrence", start=0)
    return ranked.select(*KEY, "user_id", F.col("occurrence").cast("long"))


def split_rank():
    """Priority of a split when one row per item_id is kept (train first)."""
    expr = F.lit(len(SPLIT_PRIORITY))
    for i, s in reversed(list(enumerate(SPLIT_PRIORITY))):
        expr = F.when(F.col("split") == s, F.lit(i)).otherwise(expr)
    return expr


def dedup_first(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per item_id: the row of the highest-priority split.

    ``min_by`` is an ordinary aggregate, so an item repeated many times is
    reduced on the map side instead of being gathered by a window.
    """
    others = [c for c in columns if c != "item_id"]
    picked = df.groupBy("item_id").agg(F.min_by(F.struct(*others), split_rank()).alias("__row"))
    return picked.select("item_id", *[F.col(f"__row.{c}").alias(c) for c in others])


DEDUP_COLUMNS = ["item_id", "split", "user_id", "category_name", "price", "activation_date", "image",
                 "deal_probability"]


def listing_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item_id, preferring train, then train_active, test, test_active."""
    ads = read_table(spark, data_dir, "ads").select(*DEDUP_COLUMNS)
    return dedup_first(ads, DEDUP_COLUMNS)


_L = "(SELECT DISTINCT ON (split, item_id) * FROM ads)"

PRICE_IMPUTATION_SQL = f"""
WITH l AS (SELECT split, item_id, coalesce(price, avg(price) OVER (PARTITION BY split)) price_filled FROM {_L})
SELECT split, item_id, price_filled, CASE WHEN price_filled + 0.001 > 0 THEN ln(price_filled + 0.001) END log_price FROM l
"""

COUNT_LOG_SQL = f"""
SELECT split, item_id, CASE WHEN item_seq_number > -1 THEN ln(1 + item_seq_number) END log_item_seq,
       CASE WHEN image_top_1 > -1 THEN ln(1 + image_top_1) END log_image_top_1 FROM {_L}
"""

STANDARD_SCALE_SQL = f"""
WITH l AS (SELECT * FROM {_L})
SELECT split, item_id,
""" + ",\n".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER w = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER w) / stddev_pop({c}) OVER w END AS {c}_z" for c in SCALED_COLUMNS) + \
    "\nFROM l WINDOW w AS (PARTITION BY split)"

MINMAX_SQL = f"""
WITH l AS (SELECT * FROM {_L})
SELECT split, item_id,
""" + ",\n".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}_mm"
    for c in ["item_seq_number", "image_top_1"]) + "\nFROM l"

LABEL_CODES_SQL = f"""
WITH l AS (SELECT split, item_id, coalesce(region,'missing') region, coalesce(city,'missing') city,
  coalesce(parent_category_name,'missing') parent_category_name, coalesce(category_name,'missing') category_name,
  coalesce(user_type,'missing') user_type, coalesce(param_1,'missing') param_1,
  coalesce(param_1,'missing') || ' ' || coalesce(param_2,'missing') || ' ' || coalesce(param_3,'missing') param_123 FROM {_L})
SELECT split, item_id,
""" + ",\n".join(
    f"CAST(dense_rank() OVER (ORDER BY {c} COLLATE \"binary\") - 1 AS INTEGER) AS {name}"
    for c, name in CODE_COLUMNS.items()) + "\nFROM l"

ONE_HOT_SQL = f"""
WITH l AS (SELECT * FROM {_L}),
p AS (""" + "\nUNION ALL\n".join(
    f"SELECT split, item_id, '{c}' col, coalesce({c}, 'missing') val FROM l" for c in ONE_HOT_COLUMNS) + """)
SELECT split, item_id, col || '=' || val AS term, 1.0::DOUBLE AS value FROM p
WHERE (col, val) IN (SELECT (col, val) FROM p WHERE split = 'train')
"""

DATE_PARTS_SQL = f"""
SELECT split, item_id, CAST(isodow(activation_date) - 1 AS INTEGER) weekday, CAST(weekofyear(activation_date) AS INTEGER) iso_week,
       CAST(dayofmonth(activation_date) AS INTEGER) day_of_month, CAST(dayofyear(activation_date) AS INTEGER) day_of_year FROM {_L}
"""

TIME_SPLIT_SQL = f"""
SELECT item_id, activation_date, CASE WHEN activation_date <= DATE '2017-03-26' THEN 'fit' ELSE 'valid' END role
FROM {_L} WHERE split = 'train'
"""

SCHEMA_NARROWING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' column_name, min({c})::DOUBLE min_value, max({c})::DOUBLE max_value,
  CASE WHEN count({c}) = 0 THEN NULL WHEN bool_or({c} <> floor({c})) THEN 'float'
       WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint'
       WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint'
       WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int'
       WHEN min({c}) > -9223372036854775808 AND max({c}) < 9223372036854775807 THEN 'bigint' ELSE 'float' END narrow_type
FROM ads""" for c in NARROWED_COLUMNS)

OCCURRENCE_SQL = f"""
SELECT split, item_id, user_id,
  row_number() OVER (PARTITION BY user_id ORDER BY activation_date, split COLLATE "binary", item_id COLLATE "binary") - 1 AS occurrence
FROM {_L}
"""

DEDUP_FIRST_SQL = """
SELECT DISTINCT ON (item_id) item_id, split, user_id, category_name, price, activation_date, image, deal_probability
FROM ads ORDER BY item_id, CASE split WHEN 'train' THEN 0 WHEN 'train_active' THEN 1 WHEN 'test' THEN 2
                                      WHEN 'test_active' THEN 3 ELSE 4 END
"""
