"""Readers: stored tables, headerless CSV, landed files and the quote provider."""
