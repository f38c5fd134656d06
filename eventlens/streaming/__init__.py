"""Structured Streaming versions of the merge and panel jobs."""
