"""Incrementally load incoming CSV files into a table with Spark, and audit the loads."""
