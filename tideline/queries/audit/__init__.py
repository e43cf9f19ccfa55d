"""Reports on the maintenance log."""
