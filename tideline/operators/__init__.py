"""Operators that inspect, load, rewrite and archive the rows of a table or table family."""
