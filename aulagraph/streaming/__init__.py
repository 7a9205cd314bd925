"""Structured Streaming jobs over the crawl log as it is appended."""
