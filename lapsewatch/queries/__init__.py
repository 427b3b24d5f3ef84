"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a full job write its outputs to a new folder under `spark.checkpoint.dir`; call
the job in `lapsewatch.plans` or `lapsewatch.streaming` to set the output path. Each `*_sql` module
provides DuckDB SQL reference queries that the tests compare its sibling module's results against.
"""
