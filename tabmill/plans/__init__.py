"""Analysis pipelines for each dataset, composed from sources, operators and models.

Functions decorated with ``@query`` run on a directory of Parquet tables; all others take
DataFrames. Where a query can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB
reference implementation for the tests.
"""
