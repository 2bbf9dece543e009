"""Data sources and sinks: declared input tables, output folders and the console."""
