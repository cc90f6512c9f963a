"""Data quality: key and column constraints, and source-to-warehouse reconciliation."""
