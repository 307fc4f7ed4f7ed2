"""Named jobs over the forum tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` reading the
tables of ``data_dir``; jobs that write take explicit input and output
paths. Where a query's result can be stated in SQL, the SQL sits beside it
as a constant (DuckDB dialect, tables as views under their own names) and
the test suite compares the two.
"""
