"""I/O for Parquet tables, raw transport files and job output stores."""
