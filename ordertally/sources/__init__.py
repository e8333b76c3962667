"""Sources: the raw tables and the order topic, in batch or as a stream."""
