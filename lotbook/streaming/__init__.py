"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must still be processed, so no job uses a watermark. State is kept
in the stored tables rather than in Spark's state store, where it would grow without bound.
"""
