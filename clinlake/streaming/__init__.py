"""Structured Streaming jobs over delivered files and the nightly bronze feeds."""
