"""Structured Streaming jobs that update tables incrementally as records and pages arrive.

By default, late data is never dropped and results do not depend on arrival order or batch boundaries.
"""
