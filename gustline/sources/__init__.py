"""Data sources and sinks: CSV files, topics and tables."""
