"""Structured Streaming jobs over the topic: landing, live boards and counters."""
