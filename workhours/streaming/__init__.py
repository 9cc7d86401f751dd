"""Structured Streaming jobs that keep the clean table and the mart current."""
