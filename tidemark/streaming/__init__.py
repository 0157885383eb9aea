"""Structured Streaming jobs and the per-key state functions they run in the state store."""
