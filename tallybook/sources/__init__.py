"""Data sources and sinks: drop folders, text files, tables and scratch storage."""
