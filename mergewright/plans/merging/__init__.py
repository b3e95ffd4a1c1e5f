"""Merge the migrated service's records into the master tables, and upsert leads."""
