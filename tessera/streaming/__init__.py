"""Structured Streaming jobs that keep a table current from a stream of rows.

Batches only add rows for what they change; the newest row of a key is found on reading.
Adding a batch's rows once more changes nothing, so a batch repeated after a failure is
harmless.  What must be remembered between batches is in Spark's own state and checkpoint.
"""
