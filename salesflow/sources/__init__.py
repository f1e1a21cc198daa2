"""Readers for stored tables, watched folders, topics and databases."""
