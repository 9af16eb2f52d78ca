"""Continuous versions of the batch jobs on Structured Streaming.

Each job reads files as they land, keeps its progress in a checkpoint folder
and writes to a sink that is exactly-once on restart (the file sink's commit
log, or a complete-mode result replaced whole).  ``trigger(availableNow=True)``
processes everything that has landed and stops, so the same code serves
scheduled catch-up runs and always-on streams.
"""
