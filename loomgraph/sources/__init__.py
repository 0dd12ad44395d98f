"""Readers: Parquet tables, XML corpora, CSV files and Turtle files."""
