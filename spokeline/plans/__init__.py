"""Batch jobs and reports. Each takes its inputs as DataFrames, paths or table names."""
