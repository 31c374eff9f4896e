"""Named jobs.  Each public job is a function ``(spark, data_dir, **params) -> DataFrame``
reading the input tables from ``data_dir``.  Where a job's result can be stated in
plain SQL, the SQL sits beside it as a constant named for what it computes; the
tests run that SQL on DuckDB over the same Parquet files and compare."""
