"""Batch jobs that load, enrich and maintain the sales data."""
