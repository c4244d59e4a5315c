"""Streaming jobs. Each ``start_*`` function returns the running query.

Messages can arrive days late and must still be processed, so no job drops rows behind a watermark
unless configured to. Results are persisted in tables, and each micro-batch writes only the time
partitions it affects. Writes are keyed by batch ID, so replays after a failure are idempotent.
"""
