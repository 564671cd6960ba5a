"""Data sources and sinks: CSV files, topics, catalog tables and scratch space."""
