"""Output storage: Parquet tables, the Spark catalog and external databases."""
