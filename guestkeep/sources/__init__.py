"""Data I/O: table definitions, Parquet, CSV, JDBC, job outputs and the shared scratch directory."""
