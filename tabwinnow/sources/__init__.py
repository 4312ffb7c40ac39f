"""Readers for delimited files and Parquet tables, and crash-safe table writers."""
