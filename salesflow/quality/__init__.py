"""Data quality checks that detect and explain invalid records, duplicates and drift."""
