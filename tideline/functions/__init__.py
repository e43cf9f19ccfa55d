"""Column expressions for calendars, integer time keys, range routing and strict parsing."""
