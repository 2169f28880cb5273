"""Structured Streaming jobs: sinks, checkpointed pipelines and event-time windows."""
