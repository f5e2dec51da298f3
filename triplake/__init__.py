"""Spark pipelines that ingest taxi trip CSVs through a topic into a Parquet lake for analytics."""

__version__ = "0.1.0"
