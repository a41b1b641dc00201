"""Ingestion and data quality checks for incoming exports."""
