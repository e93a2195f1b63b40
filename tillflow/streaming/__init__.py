"""Structured Streaming job for sale events."""
