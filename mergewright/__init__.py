"""Consolidate two services' data on Spark, verify that no data was lost, and report on the result."""
