"""Readers and writers for CSV exports and interchange files, Parquet tables, the warehouse and relational databases."""
