"""Audit log reports: runs, failures, and reconciliation against the policies and the catalog."""
