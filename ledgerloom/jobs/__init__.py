"""Batch jobs that modify a warehouse. Each is safe to rerun after an interruption."""
