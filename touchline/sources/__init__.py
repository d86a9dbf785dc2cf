"""Readers and writers: the input tables, their current versions, CSV and JSON."""
