"""Readers: Parquet tables by name, CSV files with NA as missing, and delivered roster lines."""
