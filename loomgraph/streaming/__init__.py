"""Structured Streaming jobs that keep the graphs current as deliveries arrive."""
