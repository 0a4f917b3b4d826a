"""Prebuilt jobs for loan default risk and trip spending.

Each job takes a Spark session and an input directory and returns a DataFrame. Jobs that write files
also take an output directory. Modules ending in ``_sql`` contain equivalent DuckDB queries, which
the tests use as reference implementations.
"""
