"""End-to-end maintenance runs on stored copies of the user tables."""
