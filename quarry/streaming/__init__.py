"""Structured Streaming jobs: file sources, checkpointed aggregates,
per-batch snapshots, rule-driven filtering, de-duplication and file sinks."""
