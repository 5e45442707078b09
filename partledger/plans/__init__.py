"""Named reports and jobs. Each takes a SparkSession and the source data directory, and returns a DataFrame.

Jobs that publish tables take an ``output_dir``, which defaults to a scratch directory in shared storage that exists
for the lifetime of the application. Each package's ``sql`` module provides independent reference queries in DuckDB
SQL, which the tests compare results against.
"""
