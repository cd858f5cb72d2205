"""I/O for CSV files, Parquet tables and scratch space on shared storage."""
