"""Predefined queries over a directory of graph tables, each a function of ``(spark, sf_dir)``.

Where a query can be expressed in SQL, a constant next to it holds the reference statement, written
in DuckDB's dialect against views named after the tables. The tests compare the two results.
"""
