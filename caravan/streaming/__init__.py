"""Structured Streaming jobs for the hourly weather feeds.

Each job reads its feed as a file stream and upserts lake tables from ``foreachBatch``: a
micro-batch is merged into the date partitions it touches, so the result is the same for
any split into micro-batches, any arrival order and any restart (a replayed micro-batch
merges to the same rows). Progress is kept in the checkpoint location.
"""
