"""Monitoring jobs for connector metrics and container logs."""
