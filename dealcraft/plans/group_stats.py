"""Single-grouping statistics attached to every listing.

The grouping runs over the distinct listings of all four splits, with NULL
category values replaced by 'missing', so every listing belongs to a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.operators import grouping as G
from dealcraft.sources.tables import fill_missing, listings

DEFAULT_KEYS = ("region", "category_name")


def _keyed_listings(spark: SparkSession, data_dir: str, keys: Sequence[str], extra: Sequence[str]) -> DataFrame:
    base = listings(spark, data_dir, list(keys) + list(extra))
    return base.withColumns({k: fill_missing(k) for k in keys})


def listings_with_filled_price(spark: SparkSession, data_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct listings with NULL prices replaced by their split's mean price."""
    base = _keyed_listings(spark, data_dir, keys, ["price"])
    return G.fill_by_group_mean(base, "price", ["split"])


def group_count_attach(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Number of listings (all splits) sharing each listing's grouping values."""
    keys = list(keys)
    base = _keyed_listings(spark, data_dir, keys, [])
    stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_count"))
    return G.attach(base, stats, keys).select("split", "item_id", "group_count")


def group_distinct_count(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Number of distinct sellers among the listings of each listing's group."""
    keys = list(keys)
    base = _keyed_listings(spark, data_dir, keys, ["user_id"])
    stats = base.groupBy(*keys).agg(F.count_distinct("user_id").alias("n_distinct_users"))
    return G.attach(base, stats, keys).select("split", "item_id", "n_distinct_users")


def group_mean_attach(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean split-mean-imputed price of each listing's group."""
    keys = list(keys)
    base = listings_with_filled_price(spark, data_dir, keys)
    stats = base.groupBy(*keys).agg(F.avg("price").alias("group_mean_price"))
    return G.attach(base, stats, keys).select("split", "item_id", "group_mean_price")


def group_variance_attach(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Sample variance of imputed price per group; one-row groups get the listing-weighted mean variance."""
    keys = list(keys)
    base = listings_with_filled_price(spark, data_dir, keys)
    stats = base.groupBy(*keys).agg(F.var_samp("price").alias("group_var_price"),
                                    F.count(F.lit(1)).alias("__rows"))
    filled = G.fill_with_weighted_mean(stats, stats, "group_var_price", "__rows").drop("__rows")
    return G.attach(base, filled, keys).select("split", "item_id", "group_var_price")


def group_median_attach(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Exact interpolated median of imputed price per group."""
    keys = list(keys)
    base = listings_with_filled_price(spark, data_dir, keys)
    stats = G.exact_median(base, keys, "price", "group_median_price")
    return G.attach(base, stats, keys).select("split", "item_id", "group_median_price")


def group_mode_value(spark: SparkSession, data_dir: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Most frequent image class (NULL as -999) among train and test listings of each group."""
    keys = list(keys)
    base = _keyed_listings(spark, data_dir, keys, ["image_top_1"])
    labelled = (base.where(F.col("split").isin("train", "test"))
                .withColumn("image_top_1", F.coalesce("image_top_1", F.lit(-999.0))))
    stats = G.mode_value(labelled, keys, "image_top_1", "group_top_image")
    return G.attach(base, stats, keys).select("split", "item_id", "group_top_image")


MULTI_TARGETS = {"price": "price", "seq": "item_seq_number"}


def multi_target_group_stats(spark: SparkSession, data_dir: str,
                             keys: Sequence[str] = ("parent_category_name", "user_type"),
                             targets: dict[str, str] | None = None) -> DataFrame:
    """Distinct count, mode, mean and sample variance of several targets per group.

    Distinct counts, means and variances come from one aggregation; each mode
    needs its own value-count pass, joined on the group keys.
    """
    keys = list(keys)
    targets = targets or MULTI_TARGETS
    base = _keyed_listings(spark, data_dir, keys, list(targets.values()))
    aggs = []
    for prefix, col in targets.items():
        aggs += [F.count_distinct(col).alias(f"{prefix}_n_distinct"),
                 F.avg(col).alias(f"{prefix}_mean"),
                 F.var_samp(col).alias(f"{prefix}_var")]
    out = base.groupBy(*keys).agg(*aggs)
    for prefix, col in targets.items():
        out = out.join(G.mode_value(base, keys, col, f"{prefix}_mode"), keys, "left")
    cols = list(keys)
    for prefix in targets:
        cols += [f"{prefix}_n_distinct", f"{prefix}_mode", f"{prefix}_mean", f"{prefix}_var"]
    return out.select(*cols)


# DuckDB statements stating the same results over views named after the tables.
_LISTINGS_SQL = "(SELECT DISTINCT ON (split, item_id) * FROM ads)"

GROUP_COUNT_SQL = f"""
WITH l AS (SELECT split, item_id, coalesce(region,'missing') r, coalesce(category_name,'missing') c FROM {_LISTINGS_SQL})
SELECT split, item_id, count(*) OVER (PARTITION BY r, c) AS group_count FROM l
"""

GROUP_DISTINCT_USERS_SQL = f"""
WITH l AS (SELECT split, item_id, user_id, coalesce(region,'missing') r, coalesce(category_name,'missing') c FROM {_LISTINGS_SQL}),
g AS (SELECT r, c, count(DISTINCT user_id) n FROM l GROUP BY r, c)
SELECT split, item_id, n AS n_distinct_users FROM l JOIN g USING (r, c)
"""

_FILLED_PRICE_SQL = f"""
l0 AS (SELECT split, item_id, price, coalesce(region,'missing') r, coalesce(category_name,'missing') c FROM {_LISTINGS_SQL}),
l AS (SELECT split, item_id, r, c, coalesce(price, avg(price) OVER (PARTITION BY split)) price FROM l0)
"""

GROUP_MEAN_PRICE_SQL = f"""
WITH {_FILLED_PRICE_SQL}
SELECT split, item_id, avg(price) OVER (PARTITION BY r, c) AS group_mean_price FROM l
"""

GROUP_VARIANCE_PRICE_SQL = f"""
WITH {_FILLED_PRICE_SQL},
v AS (SELECT split, item_id, var_samp(price) OVER (PARTITION BY r, c) AS vv FROM l)
SELECT split, item_id, coalesce(vv, (SELECT avg(vv) FROM v)) AS group_var_price FROM v
"""

GROUP_MEDIAN_PRICE_SQL = f"""
WITH {_FILLED_PRICE_SQL}
SELECT split, item_id, median(price) OVER (PARTITION BY r, c) AS group_median_price FROM l
"""

GROUP_TOP_IMAGE_SQL = f"""
WITH l AS (SELECT split, item_id, image_top_1, coalesce(region,'missing') r, coalesce(category_name,'missing') c FROM {_LISTINGS_SQL}),
vc AS (SELECT r, c, coalesce(image_top_1, -999) v, count(*) n FROM l WHERE split IN ('train','test') GROUP BY ALL),
m AS (SELECT r, c, arg_max(v, (n, -v)) AS group_top_image FROM vc GROUP BY r, c)
SELECT split, item_id, group_top_image FROM l LEFT JOIN m USING (r, c)
"""

MULTI_TARGET_STATS_SQL = f"""
WITH l AS (SELECT coalesce(parent_category_name,'missing') parent_category_name, coalesce(user_type,'missing') user_type,
                  price, item_seq_number FROM {_LISTINGS_SQL}),
pm AS (SELECT parent_category_name, user_type, arg_max(price, (n, -price)) m FROM
         (SELECT parent_category_name, user_type, price, count(*) n FROM l WHERE price IS NOT NULL GROUP BY ALL) GROUP BY ALL),
sm AS (SELECT parent_category_name, user_type, arg_max(item_seq_number, (n, -item_seq_number)) m FROM
         (SELECT parent_category_name, user_type, item_seq_number, count(*) n FROM l WHERE item_seq_number IS NOT NULL GROUP BY ALL) GROUP BY ALL),
a AS (SELECT parent_category_name, user_type,
             count(DISTINCT price) price_n_distinct, avg(price) price_mean, var_samp(price) price_var,
             count(DISTINCT item_seq_number) seq_n_distinct, avg(item_seq_number) seq_mean, var_samp(item_seq_number) seq_var
      FROM l GROUP BY ALL)
SELECT a.parent_category_name, a.user_type, price_n_distinct, pm.m AS price_mode, price_mean, price_var,
       seq_n_distinct, sm.m AS seq_mode, seq_mean, seq_var
FROM a LEFT JOIN pm USING (parent_category_name, user_type) LEFT JOIN sm USING (parent_category_name, user_type)
"""
