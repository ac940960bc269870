"""Self-contained queries: each function takes a SparkSession and a landing folder and returns a DataFrame.

No existing warehouse is required. Queries that return a job's output run the actual job against a
temporary warehouse in the cluster's checkpoint directory and read back the result.

The `sql` folder contains DuckDB reference implementations of most queries, which the tests use as a cross-check.
"""
