"""Data quality checks for raw snapshots: discovery, validation and failure diagnostics."""
