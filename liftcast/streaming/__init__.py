"""Structured Streaming jobs whose results do not depend on batch boundaries, arrival order or restarts."""
