"""Structured Streaming jobs that incrementally update tables as slots, files and edits arrive.

Late data must never be dropped, so there are no watermarks. Jobs persist their state in tables
rather than in the state store, which would grow without bound in the absence of a watermark.
"""
