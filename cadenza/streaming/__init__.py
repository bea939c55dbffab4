"""Structured Streaming forms of the listen, request and access-log jobs."""
