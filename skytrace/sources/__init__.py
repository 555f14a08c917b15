"""Readers for the landing area, the downloader log and the lookup tables."""
