"""Reading and writing tables: Parquet datasets, CSV logs, typed loads with quarantine."""
