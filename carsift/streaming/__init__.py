"""Structured Streaming jobs over incoming record lines and page fetches."""
