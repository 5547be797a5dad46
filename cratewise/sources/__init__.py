"""Readers and writers for the source API, input files, the Parquet data lake and SQL databases."""
