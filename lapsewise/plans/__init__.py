"""Named queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also
write files accept an ``output_dir``, which defaults to a new directory in the shared scratch space.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
