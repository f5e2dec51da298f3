"""Data quality checks for deliveries, the topic and the lake."""
