"""Structured Streaming jobs that incrementally update a table as files land in a directory.

Each job takes a source directory, a destination and a trigger interval, and returns its running
query. The checkpoint is stored under the destination, so a restarted job resumes where it stopped.
"""
