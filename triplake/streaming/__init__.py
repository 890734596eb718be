"""Structured Streaming jobs: the continuous gate and the incremental load.

Both are file-source streams with a checkpoint, run with any trigger
(``availableNow`` for scheduled catch-up).  Every ``foreachBatch`` write is
keyed by the micro-batch id and overwrites its own folder or version, so a
micro-batch replayed after a failure rewrites exactly what it wrote before.
No watermark is used: updates are never dropped for being late.
"""
