"""Structured Streaming jobs. Each is checkpointed and tolerates replayed micro-batches."""
