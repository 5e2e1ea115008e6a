"""Structured Streaming jobs: exactly-once ingestion of delivered files,
incrementally maintained cells and counts, streaming scoring and
incremental DSGD refinement."""
