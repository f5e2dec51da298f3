"""Batch jobs that move trips between CSV deliveries, the topic, the lake and the summary table."""
