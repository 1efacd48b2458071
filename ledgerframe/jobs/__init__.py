"""Batch jobs: each reads tables, applies operators and publishes its results atomically."""
