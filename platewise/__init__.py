"""Batch and streaming Spark jobs for a restaurant ordering platform."""
