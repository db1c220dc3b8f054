"""Readers and writers: Parquet, JSON Lines and catalog tables."""
