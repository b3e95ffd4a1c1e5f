"""Constraint checks, the integrity audit and column statistics of loaded tables."""
