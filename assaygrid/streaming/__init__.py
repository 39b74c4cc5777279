"""Structured Streaming jobs that keep stored tables and published summaries up to date.

Each job takes a streaming DataFrame and an output folder, which also holds its checkpoint, and
returns the started query. Every micro-batch is written idempotently as one version of the output,
so a job can be stopped at any point and restarted.
"""
