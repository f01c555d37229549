"""Ingestion and data quality checks for ride files and the live feed."""
