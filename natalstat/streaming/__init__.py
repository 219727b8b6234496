"""Streaming jobs over landed extract files."""
