"""Structured Streaming versions of the jobs.

Rows can arrive months late and must still be included, so no stream uses a watermark. Each stream
tracks its progress in a checkpoint folder, and warehouse writes are idempotent, so a micro-batch
can safely be replayed after a restart.
"""
