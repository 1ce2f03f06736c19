"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a whole job
runs that job and writes its output to a new scratch directory. The ``*_sql`` modules contain
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
