"""Cluster memory and vcore usage reports, derived from container allocation records."""
