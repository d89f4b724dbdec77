"""Storage I/O: input datasets, CSV files, the Parquet warehouse and JDBC."""
