"""Data sources and sinks: catalog tables, directories, logs and databases."""
