"""Data quality checks for missing, duplicate, implausible and flatlined readings in the archive."""
