"""Structured Streaming jobs. Each can be stopped and resumed, and applies every micro-batch exactly once."""
