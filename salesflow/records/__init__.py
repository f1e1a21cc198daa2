"""Typed views of the raw messages, and the enrichment that turns invoices into results."""
