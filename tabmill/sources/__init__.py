"""Readers that load Parquet tables, CSV files and JSON Lines into typed DataFrames."""
