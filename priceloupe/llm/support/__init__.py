"""Shared corpus operator utilities: batching, hashing, counting, fitting and checkpointing."""
