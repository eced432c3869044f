"""Batch jobs that orchestrate operators and sources and handle commits and restarts."""
