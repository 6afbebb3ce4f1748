"""storeledger: back-office batch and streaming jobs for a multi-branch food-service chain, on Spark.

Every job is a function from DataFrames to DataFrames.  It turns sales into stock consumption, keeps the stock
ledger and stock master consistent, posts and costs transfers, consolidates the item catalog, bills charge
invoices, builds replication documents and produces the daily register report, for every branch, terminal and
date in one run.

Layout:

* ``sources``    reading the tables, workbooks and JSON responses; writing snapshots, workbooks and files
* ``functions``  small column helpers (prefixes, padding, rounding, size-checked broadcast)
* ``operators``  the jobs themselves, one module per business area
* ``plans``      named queries: ``fn(spark, folder) -> DataFrame`` over a folder of Parquet tables
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
