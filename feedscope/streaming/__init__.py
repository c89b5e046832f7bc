"""Structured Streaming sources, sinks and the streaming analyses."""
