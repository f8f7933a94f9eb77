"""Data quality checks for trip records and the bronze, silver and gold layers."""
