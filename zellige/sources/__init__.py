"""I/O for CSV exports, Parquet tables, databases and scratch storage."""
