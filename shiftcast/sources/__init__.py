"""Readers and cleaners for the delivered feeds, and the snapshot store."""
