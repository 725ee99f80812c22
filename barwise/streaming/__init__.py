"""Structured Streaming jobs over the landed quote feed and news replies.

Each job reads a landing folder with ``readStream``, keeps its progress in a
checkpoint under the shared ``spark.checkpoint.dir`` and writes idempotently
per micro-batch (a replayed batch finds its output committed and keeps it), so an executor
or driver restart neither loses nor repeats rows.
"""
