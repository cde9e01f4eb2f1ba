"""Structured Streaming jobs.

No job sets a watermark: point-of-sale data can arrive weeks late and must not be dropped.
"""
