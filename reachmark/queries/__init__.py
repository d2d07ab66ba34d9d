"""Named queries: every job and report as a function of a SparkSession and a data directory.

The directory is a warehouse or contains ``NAME.parquet`` datasets, and is treated as read-only.
Queries that write data perform real writes in scratch space and return the result read back.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the query holds the
DuckDB reference query, and the tests compare the two. The reference omits nondeterministic
columns, such as run IDs.
"""
