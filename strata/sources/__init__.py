"""Landing readers, declared schemas and the Parquet table store."""
