"""Batch jobs that build or update persisted tables. Each job is safe to rerun after an interruption."""
