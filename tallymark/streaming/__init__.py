"""Structured Streaming jobs that keep stored tables up to date.

Rows can arrive weeks late, duplicated or out of order, and none may be dropped, so no watermark
could safely expire state. The jobs therefore keep no state on the executors: it is persisted in
the store's tables, and each micro-batch rewrites only the affected rows. The batch id is
committed with those rows, which makes replaying a batch idempotent.
"""
