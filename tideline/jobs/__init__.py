"""End-to-end jobs that maintain one or all table families and manage the policy table."""
