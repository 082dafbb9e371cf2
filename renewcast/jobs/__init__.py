"""Batch job entry points. Each takes paths and settings and writes its outputs to storage."""
