"""Batch jobs that load, rebuild, append to, validate and publish stored tables."""
