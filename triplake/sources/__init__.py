"""Readers and writers: CSV deliveries, topics, the lake and other Parquet tables."""
