"""Read-only data quality checks for incoming and stored data."""
