"""Composed jobs. Each job takes a SparkSession and a folder of Parquet tables."""
