"""Structured Streaming jobs. Output tables are independent of batch boundaries, arrival order and restarts."""
