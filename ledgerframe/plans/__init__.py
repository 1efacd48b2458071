"""Predefined queries over the servicing database, each a function of ``(spark, folder)``.

The queries apply operators, jobs and streams to the tables in ``folder``, which is a database or
the output folder of earlier jobs. Queries that persist results write to a new location under
``spark.checkpoint.dir``, so the input is never modified. Each module has a ``*_sql`` counterpart
with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
