"""Data quality and reconciliation jobs for the service tables and the event log."""
