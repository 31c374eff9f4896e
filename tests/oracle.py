"""Compare a Spark result with a DuckDB statement over the same Parquet files."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("ads", "periods", "ad_images", "model_predictions", "word_vector_lines",
          "city_population", "aggregate_specs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows(values, digits):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=_sort_key)


def _sort_key(row):
    # Floats are sorted at three fewer digits, so values that differ only in the
    # last compared digit still line up for the tolerant comparison below.
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** (1 - digits), abs_tol=10.0 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql, data_dir, digits=9):
    """Same columns, same row count, and values equal to ``digits`` significant digits (relative tolerance)."""
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    duck_res = con.execute(sql)
    duck_cols = [d[0] for d in duck_res.description]
    duck_rows = duck_res.fetchall()
    assert list(df.columns) == duck_cols, (df.columns, duck_cols)
    a, b = rows(spark_rows, digits), rows(duck_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, digits)]
    assert not mismatches, mismatches[:5]
