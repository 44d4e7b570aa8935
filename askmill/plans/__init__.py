"""Batch jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that write also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``NAME_sql`` counterpart with the equivalent DuckDB SQL.
"""
