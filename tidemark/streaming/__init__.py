"""Structured Streaming jobs that feed arriving runs to the batch jobs, one complete run at a time."""
