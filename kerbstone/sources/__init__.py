"""Readers and writers for Parquet tables, CSV exports, delimited text and incrementally updated tables."""
