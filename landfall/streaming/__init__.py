"""Streaming jobs whose results do not depend on batch sizes, arrival order or restarts."""
