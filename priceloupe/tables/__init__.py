"""Parquet tables that persist across job runs."""
