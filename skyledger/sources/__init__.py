"""Readers for Parquet tables, delivered CSV files and large CSV exports."""
