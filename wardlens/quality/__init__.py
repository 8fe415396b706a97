"""Data quality reports on invalid or missing values in the raw and loaded data."""
