"""Structured Streaming jobs that consume the input feeds.

They take the same arguments as the batch jobs, process all available files, and return. When rerun
on the same store, they resume from their checkpoint. If ``every`` is set, they keep running and
poll for new files at that trigger interval.
"""
