"""Queries that read the source user tables without modifying them."""
