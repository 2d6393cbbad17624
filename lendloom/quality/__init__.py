"""Data quality checks for invalid, dropped and duplicated data across the layers."""
