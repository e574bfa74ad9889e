"""Structured Streaming jobs that keep output tables up to date regardless of batch size, arrival order or restarts."""
