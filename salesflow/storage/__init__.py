"""Scratch space and output tables with idempotent writes that are safe to retry after a failure."""
