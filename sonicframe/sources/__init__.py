"""Declared-schema sources and sinks."""
