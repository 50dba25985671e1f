"""Readers and writers at the edges: tables, staging, feeds, queue messages and landing files."""
