"""Parsing and analysis of application and daemon text logs."""
