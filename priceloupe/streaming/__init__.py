"""Structured Streaming queries and sinks for incoming listings, and historical feed replay."""
