"""Structured Streaming counterparts of the operators, and their sinks."""
