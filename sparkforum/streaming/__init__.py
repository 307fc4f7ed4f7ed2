"""Structured Streaming jobs: feed ingestion, running aggregates, keyed
store upserts and event-time windows. Each job reads files as they arrive
in a folder, keeps its progress and state in a checkpoint folder, and
writes through ``foreachBatch`` in a way that makes a replayed batch
harmless, so a restart neither loses nor repeats rows."""
