"""Structured Streaming jobs that keep results current while inputs arrive."""
