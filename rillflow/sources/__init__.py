"""Readers: stored tables, topic records (batch or stream) and delimited, JSON and key/value text."""
