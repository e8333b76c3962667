"""Order-event analytics on Spark.

Decodes JSON order messages from a topic or a table, validates them, and
reports orders placed, orders paid and paid revenue by day, hour, minute and
event-time window.  The same DataFrame transforms serve batch jobs and
Structured Streaming jobs; streaming jobs keep running totals in Spark's state
store and publish them as absolute values to a key-value counter store.

Side modules parse web access logs, filter text against a word blacklist and
audit consumer offsets.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
