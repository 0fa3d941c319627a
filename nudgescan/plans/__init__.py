"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)``, loads tables from that directory by their standard names,
and returns a DataFrame. Queries that wrap a job write its output to a scratch directory. Each
``*_sql`` module holds DuckDB reference SQL that the tests compare the matching queries against.
"""
