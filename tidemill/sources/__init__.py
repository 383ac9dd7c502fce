"""Readers and writers for files, databases and stored tables."""
