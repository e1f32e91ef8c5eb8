"""Data sources and sinks: XML, topics, tables and shared storage."""
