"""Readers and writers for the lakehouse layers (any Hadoop URI)."""
