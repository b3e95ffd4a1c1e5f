"""Batch pipelines for the marketplace, with one package per domain.

Each package contains DataFrame transformations and a ``jobs`` module whose functions take
``(spark, data_dir)``, read their input tables and return the result.
"""
