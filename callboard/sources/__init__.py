"""Data sources and sinks: Parquet directories, snapshots, shared storage and databases."""
