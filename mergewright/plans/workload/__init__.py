"""Reports on periodic snapshots of database sessions."""
