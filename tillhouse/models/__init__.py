"""Models trained on warehouse data with MLlib and DataFrame aggregations."""
