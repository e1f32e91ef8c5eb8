"""Ingest nested records from XML files and topics into flattened, merged tables with PySpark."""

__version__ = "0.1.0"
