"""Readers (with declared schemas) and retry-safe sinks of the job's tables."""
