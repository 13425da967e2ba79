"""Readers and writers: project tables, delivered archives, the raw lake."""
