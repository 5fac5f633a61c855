"""Spark application history derived from event logs."""
