"""Readers and writers for CSV files, Parquet tables, versioned stores and scratch space."""
