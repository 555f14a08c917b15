"""Structured Streaming jobs over the landing listing and the downloader log."""
