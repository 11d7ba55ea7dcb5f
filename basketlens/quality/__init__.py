"""Data quality checks for the source data."""
