"""Load tables from a source into a target and verify the written data."""
