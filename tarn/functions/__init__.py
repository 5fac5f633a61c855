"""Shared column expressions. All are evaluated in the JVM, without Python UDFs."""
