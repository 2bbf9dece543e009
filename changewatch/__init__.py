"""Serialize, ingest, monitor and replay the change feed of a wide-column table on Spark."""

__version__ = "0.1.0"
