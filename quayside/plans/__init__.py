"""Predefined jobs for the order feed.

Each job takes a SparkSession and ``sf_dir``, the input table directory, and returns a DataFrame.
Jobs that write tables use a new dataset in the cluster's shared folder and never modify their
input. A job's ``*_SQL`` constant is an equivalent DuckDB reference query, written for clarity
rather than scale; the tests compare the two results.
"""
