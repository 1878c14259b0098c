"""Readers and writers for the flow, detection and model tables."""
