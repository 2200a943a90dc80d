"""Structured Streaming jobs over landing folders.

Every query runs with a checkpoint location, so it can be stopped at any point
and restarted: it resumes from the last committed micro-batch. Sinks are
either Spark's file sink (its commit log makes output exactly-once) or a
``foreachBatch`` writer that overwrites one folder per epoch, so a replayed
epoch replaces its own output instead of adding to it.
"""
