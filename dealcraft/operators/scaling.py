"""Column transforms fitted on a table: imputation, scaling, encodings, narrowing.

Fitted state (means, deviations, bounds, dictionaries) is itself a small
DataFrame; applying it is a join (or a one-row broadcast for global state).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcraft.operators.ranking import dense_codes


def log_offset(c: Column, eps: float = 0.001) -> Column:
    """ln(x + eps); NULL where the argument is not positive."""
    arg = c + F.lit(eps)
    return F.when(arg > 0, F.log(arg))


def log1p_safe(c: Column) -> Column:
    """ln(1 + x); NULL where x <= -1 or x is NULL."""
    return F.when(c > -1, F.log1p(c))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Bound a column; NULL stays NULL."""
    return F.when(c.isNull(), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def standard_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = "_z") -> DataFrame:
    """Z-score with the population deviation, within ``by`` groups; 0 where the deviation is 0.

    Without ``by`` the fitted mean and deviation of every column form one row,
    read on the driver (two numbers per column) and applied as constants.
    """
    by = list(by)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"__mu_{c}"), F.stddev_pop(c).alias(f"__sd_{c}")]
    if not cols:
        return df
    if by:
        joined = df.join(df.groupBy(*by).agg(*aggs), by, "left")
        mu = {c: F.col(f"__mu_{c}") for c in cols}
        sd = {c: F.col(f"__sd_{c}") for c in cols}
    else:
        fitted = df.agg(*aggs).first()
        joined = df
        mu = {c: F.lit(fitted[f"__mu_{c}"]).cast("double") for c in cols}
        sd = {c: F.lit(fitted[f"__sd_{c}"]).cast("double") for c in cols}
    exprs = {}
    for c in cols:
        exprs[c + suffix] = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(sd[c] == 0, F.lit(0.0)).otherwise((F.col(c) - mu[c]) / sd[c])
    out = joined.withColumns(exprs)
    return out.drop(*[f"__{p}_{c}" for c in cols for p in ("mu", "sd")]) if by else out


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_mm") -> DataFrame:
    """(x - min) / (max - min) over the whole table; 0 where max equals min.

    The bounds of every column form one row, read on the driver (two numbers
    per column) and applied as constants.
    """
    if not cols:
        return df
    bounds = df.agg(*[e for c in cols for e in (F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}"))]).first()
    exprs = {}
    for c in cols:
        lo, hi = F.lit(bounds[f"__lo_{c}"]).cast("double"), F.lit(bounds[f"__hi_{c}"]).cast("double")
        exprs[c + suffix] = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return df.withColumns(exprs)


def fit_label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Dictionary (column, value, code): zero-based rank of each value in code-point order."""
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                          for c in cols])).alias("p")).select("p.*")
    return dense_codes(pairs, ["column"], "value", "code").withColumn("code", F.col("code").cast("int"))


def apply_label_codes(df: DataFrame, codes: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Attach the code of each column (``cols`` maps input column to output name)."""
    out = df
    for c, name in cols.items():
        d = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(name))
        out = out.join(d, c, "left")
    return out


NARROW_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
                ("int", -2147483648, 2147483647), ("bigint", -9223372036854775808, 9223372036854775807))


def narrowing_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: min, max and the narrowest integer type whose range strictly contains them, else float."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"),
                 F.max(F.when((F.col(c) % 1) != 0, 1).otherwise(0)).alias(f"{c}__frac")]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        lo, hi, frac = F.col(f"{c}__lo"), F.col(f"{c}__hi"), F.col(f"{c}__frac")
        kind = F.lit("float")
        for name, tmin, tmax in reversed(NARROW_TYPES):
            kind = F.when((lo > F.lit(tmin).cast("double")) & (hi < F.lit(tmax).cast("double")), F.lit(name)) \
                .otherwise(kind)
        kind = F.when(lo.isNull(), F.lit(None).cast("string")).when(frac == 1, F.lit("float")).otherwise(kind)
        rows.append(F.struct(F.lit(c).alias("column_name"), lo.cast("double").alias("min_value"),
                             hi.cast("double").alias("max_value"), kind.alias("narrow_type")))
    return wide.select(F.inline(F.array(*rows)))


def apply_narrowing(df: DataFrame, report_rows: list) -> DataFrame:
    """Cast each reported column to its narrow type (``float`` means 32-bit float)."""
    casts = {r["column_name"]: F.col(r["column_name"]).cast(r["narrow_type"])
             for r in report_rows if r["narrow_type"] is not None}
    return df.withColumns(casts)
