"""Readers and writers for the feed, the report lake, the window store and plain tables."""
