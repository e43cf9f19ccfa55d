"""Plan the maintenance a policy requires for a table family at a given time, before making any changes."""
