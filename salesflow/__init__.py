"""Invoice enrichment, sales reports, lineage and monitoring as Spark jobs."""

__version__ = "0.1.0"
