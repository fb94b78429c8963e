"""Data quality checks that report what the pipeline would otherwise silently pad, truncate, drop or assume."""
