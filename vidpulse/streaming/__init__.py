"""Structured Streaming jobs built from the batch operators.

Every job reads a file stream with a fixed schema, keeps its progress in a checkpoint and
writes through ``foreachBatch`` into partitions keyed by the micro-batch id, so a replayed
micro-batch replaces its own output instead of adding to it. No job sets a watermark: late
input is processed like any other.
"""
