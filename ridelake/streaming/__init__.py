"""Structured Streaming: the ride-event fan-out job and streaming aggregates."""
