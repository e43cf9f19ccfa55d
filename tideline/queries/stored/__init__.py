"""Queries that write partitioned user tables, run operations on them, and read back the results."""
