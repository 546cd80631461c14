"""Operators that turn a crawl into training data: convert, filter, deduplicate, redact and pack."""
