"""Reads of landing tables and lookup files, and the keyed Parquet store."""
