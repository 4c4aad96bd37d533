"""Readers for Parquet tables, zip archives, delimited lines and CSV files."""
