"""Structured Streaming jobs that update tables as files land.

None of them uses a watermark, since data may arrive months late and must still be processed. Batch writes
are idempotent, so results don't depend on arrival order, batch boundaries or restarts.
"""
