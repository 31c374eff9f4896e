"""Column choice, split stacking and profile merging on keyed listing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            contains: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns (all when ``keep`` is None), then drop listed columns and columns whose
    name contains any of the ``contains`` substrings."""
    cols = list(keep) if keep is not None else df.columns
    out = [c for c in cols if c not in set(drop) and not any(s in c for s in contains)]
    return df.select(*out)


def stack_splits(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-split frames by column name, tagging each row with its split."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn("split", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def take_split(df: DataFrame, name: str) -> DataFrame:
    """The rows of one split."""
    return df.where(F.col("split") == name)


def head_sample(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order, for trial runs; the order makes the sample repeatable."""
    return df.orderBy(*order).limit(n)


def merge_profiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two per-key aggregate tables; a key present in either keeps its row."""
    return left.join(right, key, "full")
