"""Pre-load validation checks that run on the catalog exports of multiple databases."""
