"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a ``StreamRun`` and returns the started query. By default
late data is never dropped, and the stored result is independent of arrival order and micro-batch
boundaries. Every sink is idempotent, so replaying a batch after a restart is safe.
"""
