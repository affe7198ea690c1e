"""Named queries, each a function ``(spark, data_dir)`` over a directory of the eight input tables.

A query runs a job or an analysis against those tables. Queries that publish output write it to an
isolated workspace and return the data read back from it.

Where a query can be expressed in SQL, an adjacent ``..._SQL`` constant holds the DuckDB equivalent,
written over views named after the tables. The tests verify each query against its reference SQL.
"""
