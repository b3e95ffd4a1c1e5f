"""Marketplace engagement metrics for executives and companies, based on page views and the audit log."""
