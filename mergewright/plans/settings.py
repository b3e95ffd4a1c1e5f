"""Defaults shared by several jobs. Each can be overridden through a job's keyword arguments."""

from datetime import date

# Reports use a fixed as-of date instead of the system clock so that reruns are deterministic.
AS_OF = date(2025, 6, 15)

# Rows created before this date are historical data, used for model training and initial loads.
HISTORY_END = date(2025, 1, 1)
