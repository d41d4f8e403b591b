"""Storage layer: datasets of Parquet tables, staging tables and checkpoints."""
