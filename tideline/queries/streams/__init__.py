"""Queries that run the streaming jobs on tables replayed as streams."""
