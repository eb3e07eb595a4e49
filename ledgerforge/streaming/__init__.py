"""Structured Streaming jobs: the investigation and the counters, run incrementally.

Every job keeps its source offsets and operator state in a checkpoint
folder, so a restart continues where it stopped. Append-only results go to
Spark's file sink, which commits each micro-batch exactly once; updated
aggregates go through ``foreachBatch`` into an epoch log that keeps one
committed copy per micro-batch, so a replayed batch never counts twice.
"""
