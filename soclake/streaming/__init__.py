"""Structured Streaming jobs.

Each job reads its source as a file stream with a checkpoint and applies its
batch twin to every micro-batch inside ``foreachBatch``. Writes go through
per-batch partitions with dynamic overwrite, so a micro-batch replayed after a
failure replaces its own output instead of adding to it, and a restart
resumes from the checkpoint without loss or double writes.
"""
