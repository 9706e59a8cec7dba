"""Reading inputs and writing results: Parquet tables, CSV folders, delivered files."""
