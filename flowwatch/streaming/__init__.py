"""Structured Streaming versions of the live detection and monitoring jobs."""
