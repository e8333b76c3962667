"""Named queries: each takes ``(spark, root)``, reads the raw tables under
``root`` and returns a DataFrame.  Reference SQL for DuckDB sits beside the
queries it describes, as ``*_SQL`` constants over views named like the tables.
"""
