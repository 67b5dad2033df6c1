"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that can be expressed in plain SQL have a matching ``<QUERY>_SQL`` constant, written in the DuckDB dialect
against views named after the tables. The tests compare each query's result with that of its reference SQL.
"""
