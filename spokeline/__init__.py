"""Bike-share trip ingestion, running metrics and catalog tables on Apache Spark."""
