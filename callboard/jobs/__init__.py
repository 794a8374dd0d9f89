"""Batch jobs that read and write persisted tables. Each is safe to rerun after an interruption."""
