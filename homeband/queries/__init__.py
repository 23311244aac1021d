"""Predefined queries over a directory of Parquet tables, each a function taking ``(spark, sf_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant in the DuckDB dialect, which reads
the tables as views of the same name. The tests compare each function's output with its reference SQL.
"""
