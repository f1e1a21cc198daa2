"""Reporting and analysis of lineage run events."""
