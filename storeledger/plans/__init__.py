"""Named queries over a folder of Parquet tables.

Each query is ``fn(spark, folder) -> DataFrame``; the folder holds one ``<table>.parquet`` per table.  Where a
query's result can be stated in plain SQL, the module holds that SQL as a constant next to the query, written
for DuckDB over the same tables, and the tests compare the two.
"""
