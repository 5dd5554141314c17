"""Structured Streaming versions of the sync jobs.

Sources are file streams over a landing folder (or one file of it); progress
and operator state live under a checkpoint folder, so a stopped query
restarted with the same checkpoint neither repeats nor skips input.  Sinks
are either Spark's exactly-once file sink or ``foreachBatch`` writers that
store each micro-batch under its batch id, so a replayed batch replaces its
own output instead of duplicating it.
"""
