"""Data sources: CSV landing files, Parquet exports, and exports split into incremental batches."""
