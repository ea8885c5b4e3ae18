"""Schemas, readers and writers of the article store, feed and side tables."""
