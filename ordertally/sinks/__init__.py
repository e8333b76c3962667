"""Sinks: the key-value counter store, batch-versioned tables and the console."""
