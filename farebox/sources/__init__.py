"""Readers: Parquet, CSV (plain and gzip), catalog tables, JDBC, monthly file sets."""
