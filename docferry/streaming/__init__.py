"""Structured Streaming jobs that update a database with exactly-once semantics across restarts.

None of them uses a watermark, because late-arriving rows must never be dropped.
"""
