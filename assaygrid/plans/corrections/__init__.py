"""Incremental application of corrections to stored tables and summaries."""
