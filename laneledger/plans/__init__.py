"""Named queries that take `(spark, data_dir)` and return a DataFrame.

Queries connect the tables in a data directory to the operators, jobs and streams. Those that write
output also accept an `output_dir`. Reusing a directory resumes or reruns the job; omitting it
starts a new run in the shared scratch directory.

Each topic's `*_sql` module defines equivalent queries in DuckDB SQL. The library never runs that
SQL; the tests use it to cross-check the Spark results.
"""
