"""Labelled feature tables, quality checks, reports and models for hourly air-quality readings."""

__version__ = "0.1.0"
