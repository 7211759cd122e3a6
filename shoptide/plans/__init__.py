"""Named jobs over the shop's tables: each takes (spark, base folder) and returns a DataFrame.

Reference SQL beside a job states its result for DuckDB over the same tables, registered
as views under their table names; the tests compare the two.
"""
