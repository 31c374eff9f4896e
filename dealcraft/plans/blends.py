"""Loading stored prediction sets, blending them and writing submissions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.operators import blend as B
from dealcraft.operators.scalar import with_scalars
from dealcraft.operators.scaling import clip
from dealcraft.session import cut_lineage, output_path
from dealcraft.sources.predictions import long_predictions, write_submission
from dealcraft.sources.tables import listings, read_table

WEIGHTED = {"gbm_dense_fold5": 0.5, "bigru_kfold": 0.25, "ridge_tfidf": 0.25}
WEIGHTED_GEOMETRIC = {"gbm_dense_fold5": 0.65, "cnn_title_desc": 0.05, "bigru_kfold": 0.3}
FINAL_GROUP_A = ("gbm_dense_fold5", "gbm_sparse_text", "gbm_seed5_full", "bigru_kfold")


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_predictions(read_table(spark, data_dir, "model_predictions"))


def prediction_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored predictions as distinct (model, item_id, prediction) rows."""
    return _long(spark, data_dir).distinct()


def blend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic mean of all models per item (items every model predicts), clipped to [0, 1]."""
    return B.blend_mean(B.complete_items(B.per_model_values(_long(spark, data_dir))))


def blend_geometric(spark: SparkSession, data_dir: str, floor: float = 1e-7) -> DataFrame:
    """Geometric mean of all models per item after flooring each value."""
    return B.blend_geometric(B.complete_items(B.per_model_values(_long(spark, data_dir))), floor)


def blend_weighted(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of the chosen models per item."""
    weights = weights or WEIGHTED
    values = B.complete_items(B.per_model_values(_long(spark, data_dir), list(weights)), list(weights))
    return B.blend_weighted(values, weights)


def blend_weighted_geometric(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None,
                             floor: float = 1e-9) -> DataFrame:
    """Weighted geometric blend of the chosen models in log space."""
    weights = weights or WEIGHTED_GEOMETRIC
    values = B.complete_items(B.per_model_values(_long(spark, data_dir), list(weights)), list(weights))
    return B.blend_weighted_geometric(values, weights, floor)


def model_diversity(spark: SparkSession, data_dir: str, anchor: str = "gbm_dense_fold5") -> DataFrame:
    """Models ranked by correlation with the anchor model, least correlated first."""
    values = B.complete_items(B.per_model_values(_long(spark, data_dir)))
    return B.correlation_with_anchor(values, anchor)


def final_blend(spark: SparkSession, data_dir: str, group_a=FINAL_GROUP_A, weight_a: float = 0.9,
                out_dir: str | None = None, group_b=None) -> DataFrame:
    """0.9 * mean(group A) + 0.1 * mean(group B) over items with exactly one value per model.

    Group B defaults to all models outside group A.  The blend is also written as a submission
    file, to ``out_dir`` or the session's output folder.
    """
    long = _long(spark, data_dir)
    # The models are a handful of names; all of them count, also one without a single usable prediction.
    models = {*group_a, *(group_b if group_b is not None else [r["model"] for r in long.select("model").distinct().collect()])}
    out = stored_blend(B.per_model_values(long, sorted(models)), models, group_a, weight_a)
    write_submission(out, out_dir or output_path(spark, "final_blend"), "final_blend")
    return out


def stored_blend(values: DataFrame, models: Collection[str], group_a: Collection[str], weight_a: float) -> DataFrame:
    """The blend of the items with exactly one value from each of ``models``, computed once."""
    return cut_lineage(B.blend_groups(B.complete_items(values.where(F.col("n_values") == 1), models), group_a, weight_a))


def submission_write(spark: SparkSession, data_dir: str, model: str = "gbm_dense_fold5",
                     out_dir: str | None = None) -> DataFrame:
    """One model's mean prediction per item, clipped; also written as a gzip CSV to ``out_dir`` or the session's output folder."""
    values = B.per_model_values(_long(spark, data_dir), [model]).where(F.col("value").isNotNull())
    out = cut_lineage(values.select("item_id", clip(F.col("value"), 0.0, 1.0).alias("deal_probability")))
    write_submission(out, out_dir or output_path(spark, "submissions"), model)
    return out


def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each stored prediction file, checked against the test listings before blending.

    Counts its rows and exact repeats; its listings, and those with a null, with different, with impossible
    predictions or that are no test listing; and the test listings without a prediction.
    """
    test = listings(spark, data_dir).where(F.col("split") == "test").select("item_id", F.lit(True).alias("known"))
    rows = read_table(spark, data_dir, "model_predictions").select("source_file", "item_id", "deal_probability")
    value = F.col("deal_probability")
    # Equal rows are counted together first, which leaves a few rows for each file and listing.
    items = (rows.groupBy("source_file", "item_id", value).agg(F.count("*").alias("copies"))
             .groupBy("source_file", "item_id").agg(
                 F.sum("copies").alias("n_rows"), (F.sum("copies") - F.count("*")).alias("n_repeats"), F.bool_or(value.isNull()).alias("null"),
                 F.count(value).alias("values"), F.coalesce(F.bool_or((value < 0) | (value > 1)), F.lit(False)).alias("outside")))
    checked = items.join(test, "item_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    audit = checked.groupBy("source_file").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_repeats").alias("n_repeats"), F.count("*").alias("n_items"), F.count_if("null").alias("n_null"),
        F.count_if(F.col("values") > 1).alias("n_conflicts"), F.count_if("outside").alias("n_out_of_range"), F.count_if(~F.col("known")).alias("n_unknown"),
        F.count_if(F.col("known") & (F.col("values") > 0)).alias("found"))
    return (with_scalars(audit, test.agg(F.count("*").alias("wanted")))
            .withColumn("n_missing", F.col("wanted") - F.col("found")).drop("wanted", "found"))


_MODEL_SQL = ("CASE WHEN regexp_matches(source_file, '_\\d{4}_\\d{4}\\.csv(\\.gz)?$') "
              "THEN regexp_replace(source_file, '_\\d{4}_\\d{4}\\.csv(\\.gz)?$', '') "
              "ELSE regexp_replace(source_file, '\\.csv(\\.gz)?$', '') END")
_LONG_CTE = f"""
lp AS (SELECT {_MODEL_SQL} model, item_id, deal_probability prediction FROM (SELECT DISTINCT * FROM model_predictions)),
pv AS (SELECT item_id, model, avg(prediction) value, count(*) n_values FROM lp WHERE prediction IS NOT NULL GROUP BY ALL)
"""


def _complete(models_sql: str | None) -> str:
    if models_sql is None:
        return """cv AS (SELECT * FROM pv WHERE item_id IN
          (SELECT item_id FROM pv GROUP BY item_id HAVING count(*) = (SELECT count(DISTINCT model) FROM pv)))"""
    return f"""cv AS (SELECT * FROM pv WHERE model IN ({models_sql}) AND item_id IN
          (SELECT item_id FROM pv WHERE model IN ({models_sql}) GROUP BY item_id
           HAVING count(*) = (SELECT count(*) FROM (VALUES {', '.join(f"({m})" for m in models_sql.split(', '))}))))"""


def _clip(e, lo, hi):
    return f"CASE WHEN {e} IS NULL THEN NULL WHEN {e} < {lo} THEN {lo} WHEN {e} > {hi} THEN {hi} ELSE {e} END"


PREDICTION_LOAD_SQL = f"WITH {_LONG_CTE} SELECT DISTINCT model, item_id, prediction FROM lp"
BLEND_MEAN_SQL = f"WITH {_LONG_CTE}, {_complete(None)} SELECT item_id, {_clip('avg(value)', 0.0, 1.0)} deal_probability FROM cv GROUP BY item_id"
BLEND_GEOMETRIC_SQL = f"WITH {_LONG_CTE}, {_complete(None)} SELECT item_id, exp(avg(ln({_clip('value', 1e-7, 1.0)}))) deal_probability FROM cv GROUP BY item_id"


def _weights_sql(weights):
    return "CASE model " + " ".join(f"WHEN '{m}' THEN {w}" for m, w in weights.items()) + " END"


_W_MODELS = ", ".join(f"'{m}'" for m in WEIGHTED)
BLEND_WEIGHTED_SQL = (f"WITH {_LONG_CTE}, {_complete(_W_MODELS)} SELECT item_id, "
                      f"sum(({_weights_sql(WEIGHTED)}) * value) / {sum(WEIGHTED.values())} deal_probability FROM cv GROUP BY item_id")
_WG_MODELS = ", ".join(f"'{m}'" for m in WEIGHTED_GEOMETRIC)
BLEND_WEIGHTED_GEOMETRIC_SQL = (
    f"WITH {_LONG_CTE}, {_complete(_WG_MODELS)} SELECT item_id, "
    f"exp(sum(({_weights_sql(WEIGHTED_GEOMETRIC)}) * ln({_clip('value', 1e-9, 1.0)})) / {sum(WEIGHTED_GEOMETRIC.values())}) "
    f"deal_probability FROM cv GROUP BY item_id")

MODEL_DIVERSITY_SQL = f"""WITH {_LONG_CTE}, {_complete(None)},
a AS (SELECT item_id, value av FROM cv WHERE model = 'gbm_dense_fold5'),
s AS (SELECT model, CASE WHEN count(*) >= 2 AND stddev_pop(value) > 0 AND stddev_pop(av) > 0
        THEN greatest(-1.0, least(1.0, covar_pop(value, av) / (stddev_pop(value) * stddev_pop(av)))) END r
      FROM cv JOIN a USING (item_id) WHERE model <> 'gbm_dense_fold5' GROUP BY model)
SELECT model, r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, model) AS INTEGER) rank FROM s"""

_A = ", ".join(f"'{m}'" for m in FINAL_GROUP_A)
FINAL_BLEND_SQL = f"""WITH {_LONG_CTE},
one AS (SELECT * FROM pv WHERE item_id NOT IN (SELECT item_id FROM pv WHERE n_values > 1)),
cv AS (SELECT * FROM one WHERE item_id IN (SELECT item_id FROM one GROUP BY item_id
        HAVING count(*) = (SELECT count(*) FROM (SELECT model FROM lp UNION SELECT unnest([{_A}])))))
SELECT item_id, {_clip(f"0.9 * avg(value) FILTER (WHERE model IN ({_A})) + 0.1 * avg(value) FILTER (WHERE model NOT IN ({_A}))", 0.0, 1.0)} deal_probability
FROM cv GROUP BY item_id"""

SUBMISSION_SQL = f"""WITH {_LONG_CTE}
SELECT item_id, {_clip('value', 0.0, 1.0)} deal_probability FROM pv WHERE model = 'gbm_dense_fold5'"""

PREDICTION_FILE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT item_id FROM ads WHERE split = 'test'),
p AS (SELECT source_file, item_id, CASE WHEN NOT isnan(deal_probability) THEN deal_probability END p FROM model_predictions)
SELECT source_file, count(*) n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p q WHERE q.source_file = p.source_file)) n_repeats,
  count(DISTINCT item_id) n_items, count(DISTINCT item_id) FILTER (WHERE p IS NULL) n_null,
  (SELECT count(*) FROM (SELECT item_id FROM p q WHERE q.source_file = p.source_file GROUP BY 1 HAVING count(DISTINCT q.p) > 1)) n_conflicts,
  count(DISTINCT item_id) FILTER (WHERE p < 0 OR p > 1) n_out_of_range,
  count(DISTINCT item_id) FILTER (WHERE item_id NOT IN (FROM t)) n_unknown,
  (SELECT count(*) FROM t) - count(DISTINCT item_id) FILTER (WHERE p IS NOT NULL AND item_id IN (FROM t)) n_missing
FROM p GROUP BY source_file
"""
