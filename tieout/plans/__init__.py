"""Batch jobs and named queries, grouped by subject area.

A named query takes a SparkSession and a directory of input tables, and returns a DataFrame. A
query that needs to persist data writes to a new workspace directory; the job that it calls takes
the path as an argument.
"""
