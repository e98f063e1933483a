"""Readers and writers for exported tables, stored results, message topics, NDJSON and databases."""
