"""Execution planning: scratch storage, broadcast limits and parallelism."""
