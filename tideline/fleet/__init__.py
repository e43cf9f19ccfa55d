"""Fleet-wide planning across all databases, using only the policy and catalog tables."""
