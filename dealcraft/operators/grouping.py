"""Group statistics attached to every row of their group.

All statistics are computed with ``groupBy`` (partial aggregation on the map
side, so a key holding a third of the rows shuffles one partial row per task)
and attached with an equi-join on the keys.  Adaptive execution broadcasts the
statistics side when its measured size is small and splits skewed row-side
partitions otherwise; no window over the raw rows is used, because a window
sends a whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcraft.operators.scalar import with_scalars


def fill_by_group_mean(df: DataFrame, col: str, by: Sequence[str], out: str | None = None) -> DataFrame:
    """Replace NULLs of ``col`` with the mean of non-null values sharing ``by``.

    The means table has one row per distinct ``by`` value (e.g. four splits).
    """
    out = out or col
    means = df.groupBy(*by).agg(F.avg(col).alias("__group_mean"))
    joined = df.join(means, list(by), "left")
    return joined.withColumn(out, F.coalesce(F.col(col), F.col("__group_mean"))).drop("__group_mean")


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Many-to-one left join of a statistics table on its keys."""
    return df.join(stats, list(keys), "left")


def weighted_fill_value(stats: DataFrame, value: str, weight: str) -> DataFrame:
    """One-row frame with the row-weighted mean of ``value`` over groups that have one.

    Weighting by the group's row count gives the mean over rows, each row once.
    """
    return stats.agg(
        (F.sum(F.when(F.col(value).isNotNull(), F.col(value) * F.col(weight)))
         / F.sum(F.when(F.col(value).isNotNull(), F.col(weight)))).alias(f"__fill_{value}"))


def fill_with_weighted_mean(df: DataFrame, stats: DataFrame, value: str, weight: str) -> DataFrame:
    """Fill NULLs of ``value`` in ``df`` with the row-weighted mean over ``stats``.

    The fill value is a single number, attached as a scalar subquery.
    """
    fill = weighted_fill_value(stats, value, weight)
    return (with_scalars(df, fill)
            .withColumn(value, F.coalesce(F.col(value), F.col(f"__fill_{value}")))
            .drop(f"__fill_{value}"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact interpolated median of ``value`` per group (NULLs ignored).

    Rows are first reduced to (group, value, count), so a group holding many
    rows but few distinct values stays small; see ``median_from_counts``.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt")))
    return median_from_counts(counts, keys, value, "__cnt", out)


def _magnitude(value: str) -> Column:
    """A number that grows with ``value``: 32 steps for each doubling, 0 for zero."""
    # Doubles range from 2^-1074 to 2^1024: with the offset, every step is positive.
    steps = F.floor(F.least(F.log2(F.abs(F.col(value).cast("double"))), F.lit(1024.0)) * 32) + 40000
    return F.when(F.col(value) > 0, steps).when(F.col(value) < 0, -steps).otherwise(F.lit(0).cast("long"))


def median_from_counts(counts: DataFrame, keys: Sequence[str], value: str, cnt: str,
                       out: str = "median") -> DataFrame:
    """Exact median per group from a (keys, value, count) table.

    A large group is not sorted as a whole.  Its values are totalled by magnitude,
    the totals tell which one or two magnitudes hold the middle, and only the values
    of these are sorted.
    """
    keys = list(keys)
    sized = counts.select(*keys, F.col(value).alias("__v"), F.col(cnt).alias("__c"), _magnitude(value).alias("__m"))
    group = Window.partitionBy(*keys)
    totals = sized.groupBy(*keys, "__m").agg(F.sum("__c").alias("__t")) \
        .withColumn("__n", F.sum("__t").over(group)) \
        .withColumn("__end", F.sum("__t").over(group.orderBy("__m").rowsBetween(Window.unboundedPreceding, 0)))
    middle = totals.select(*[F.col(k).alias(f"__g_{k}") for k in keys], F.col("__m").alias("__g_m"),
                           (F.col("__end") - F.col("__t")).alias("__before"), "__end",
                           F.floor((F.col("__n") + 1) / 2).alias("__lo"), (F.floor(F.col("__n") / 2) + 1).alias("__hi")) \
        .where("__before < __hi and __end >= __lo").drop("__end")
    same_group = [sized[k].eqNullSafe(middle[f"__g_{k}"]) for k in keys]
    run = Window.partitionBy(*keys, "__m").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = sized.join(middle, [*same_group, sized["__m"] == middle["__g_m"]]) \
        .withColumn("__last", F.col("__before") + F.sum("__c").over(run))

    def at(position: str) -> Column:
        return F.max(F.when((F.col("__last") >= F.col(position)) & (F.col("__last") - F.col("__c") < F.col(position)), F.col("__v")))

    return ranked.groupBy(*keys).agg(((at("__lo") + at("__hi")) / 2).alias(out))


def mode_value(df: DataFrame, keys: Sequence[str], value: str, out: str = "mode") -> DataFrame:
    """Most frequent non-null ``value`` per group; ties go to the lowest value.

    Two aggregations (value counts, then the best count per group) keep a hot
    group down to one row per distinct value before it reaches a single task.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__cnt")))
    return counts.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(F.col("__cnt"), -F.col(value))).alias(out))


def group_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Named aggregate expressions per group."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
