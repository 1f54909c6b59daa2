"""Structured Streaming jobs over the user-event topic."""
