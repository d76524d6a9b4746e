"""Streaming forms of the jobs: replayed inputs, checkpointed queries and replay-safe sinks."""
