"""Warehouse catalog tables, data files, backups and SQL queries."""
