"""Batch jobs. Each connects sources to operators and returns its result as a DataFrame.

Every job takes a SparkSession and `data_dir`, a directory of `<table>.parquet` files or a warehouse. Jobs
that write also take `warehouse_dir` or `output_dir`; if omitted, the job is a dry run that writes to a new
directory under `spark.checkpoint.dir`. Columns stored as decimals are returned as doubles.

The `*_sql` modules provide equivalent DuckDB queries, used as reference implementations in the tests.
"""
