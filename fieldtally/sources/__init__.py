"""Schema definitions, readers and writers for Parquet, delimited text and SQL databases."""
