"""Structured Streaming versions of the jobs, with checkpoints and table sinks."""
