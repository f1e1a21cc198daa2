"""CLI entry point for ``python -m salesflow`` and ``spark-submit``."""

from salesflow.cli import main

main()
