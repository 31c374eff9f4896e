"""Row numbers and dense codes without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` shuffles every row
of a group to one task; a group holding a third of the table would then sort
a third of the table alone.  Here rows are range-partitioned on (g, o), so a
large group spans several partitions; each partition numbers its slice, and a
small table of per-(partition, group) counts gives every slice its offset.

The numbered slices are read twice (for the counts and for the final join),
and a partition id is only meaningful for one physical plan, so the slices
are checkpointed to the shared checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcraft.session import cut_lineage


def row_number_by_range(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
                        num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """``row_number`` over ``group`` ordered by ``order`` (ties must not occur), starting at ``start``."""
    group, order = list(group), list(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *group, *order)
              .withColumn("__pid", F.spark_partition_id()))
    local = cut_lineage(ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid", *group).orderBy(*order))))
    counts = local.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__slice"))
    # One row per (partition, group): a group has at most one row per partition.
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__slice").over(before), F.lit(0))) \
        .drop("__slice")
    return (local.join(offsets, ["__pid", *group])
            .withColumn(out, F.col("__local") + F.col("__offset") + F.lit(start - 1))
            .drop("__pid", "__local", "__offset"))


def dense_codes(values: DataFrame, group: Sequence[str], value: str, out: str = "code") -> DataFrame:
    """Zero-based code of each distinct ``value`` within ``group``, in sorted order."""
    distinct = values.select(*group, value).distinct()
    return row_number_by_range(distinct, group, [value], out, start=0)
