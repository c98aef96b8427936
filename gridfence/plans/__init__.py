"""Named queries. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job use a new warehouse in scratch space and return the job's saved output.
Most queries are defined alongside equivalent DuckDB SQL over the input tables, which the tests
use as the reference result.
"""
