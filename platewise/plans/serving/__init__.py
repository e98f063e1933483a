"""Batch jobs that serve the services' read requests."""
