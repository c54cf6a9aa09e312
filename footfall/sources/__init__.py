"""Readers for feeds, raw files, CSV exports and Parquet exports."""
