"""Versioned tables: change logs, and merges and edits that each commit a new version."""
