"""Structured Streaming forms of the feedback, request and page jobs."""
