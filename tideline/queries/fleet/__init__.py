"""Plans and reports across all databases, based on their policies and catalog."""
