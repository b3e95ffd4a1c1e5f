"""Reports on contracts, invoices and the ledger. All monetary amounts use decimal types."""
