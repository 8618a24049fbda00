"""Batch jobs that write to a warehouse."""
