"""Readers and writers for Parquet inputs, CSV exports and incrementally updated tables."""
