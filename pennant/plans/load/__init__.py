"""Load snapshots into the history table, maintain it, and orchestrate the daily pipeline."""
