"""Structured Streaming jobs that incrementally update tables as exports arrive.

No job uses a watermark, because rows can arrive months late and must not be dropped. Each job's
final result is independent of input order, batch boundaries and restarts.
"""
