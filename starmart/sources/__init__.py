"""Readers for the raw inputs: Parquet tables, CSV and JSON files, and uploaded directories."""
