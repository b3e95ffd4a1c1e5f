"""Extract from and load into SQL databases over JDBC."""

__all__ = []
