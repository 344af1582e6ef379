"""Storage for results: shared working folders and updatable Parquet tables."""
