"""Readers and writers for folders, tables, markers and models."""
