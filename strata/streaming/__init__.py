"""Structured Streaming versions of the silver and catalog-commit jobs.

Every job runs with a checkpoint folder, so a stopped query restarts where it left off:
file sinks commit each micro-batch exactly once, and keyed tables are merged
idempotently, so a replayed micro-batch changes nothing.
"""
