"""Readers of the marketplace tables: Parquet bundles and CSV exports."""
