"""Generic DataFrame operators that are independent of the marketplace's tables."""
