"""Readers and writers for Parquet and CSV files, keyed tables and scratch space."""
