"""Readers and writers for input tables, stored table families, archives and the maintenance log."""
