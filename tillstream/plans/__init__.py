"""Predefined analyses over a directory of the shop's tables.

Each analysis takes `(spark, tables)` and returns a DataFrame. Analyses with side effects run in a
new scratch directory and return the output written there. Each module has a companion `_sql`
module with equivalent DuckDB queries, which the tests use as the reference implementation.
"""
