"""Readers and writers for Parquet directories, SQL databases, PostgreSQL COPY text and published targets."""
