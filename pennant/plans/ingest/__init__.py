"""Feed ingestion: fetch, parse and validate payloads, and store them as raw snapshots."""
