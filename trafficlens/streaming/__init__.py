"""Structured Streaming jobs over the page-view log as it arrives."""
