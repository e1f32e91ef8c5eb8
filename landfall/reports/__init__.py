"""Read-only reports on deliveries, the topic, the change feed and the processed table."""
