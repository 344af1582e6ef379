"""Batch jobs that write to a topic or maintain stored tables."""
