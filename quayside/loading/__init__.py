"""Load incoming CSV files into a stored table and log the outcome of each load."""
