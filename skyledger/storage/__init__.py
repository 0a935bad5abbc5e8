"""Output storage: shared folders, plain and versioned Parquet tables, and the target table."""
