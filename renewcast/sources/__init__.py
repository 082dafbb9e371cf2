"""Readers for source exports and storage for job outputs."""
