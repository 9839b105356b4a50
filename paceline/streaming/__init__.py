"""Structured Streaming versions of the ingest jobs.

Each stream writes every micro-batch into a folder named by its batch id
(overwritten on replay, so a restart after a failure neither loses nor
repeats rows) and keeps its progress in a checkpoint. The current table is
a merge on read: all fetches seen so far decide, per requested page, which
fetch wins, and only that fetch's rows are returned - even when the
winning fetch arrived before an older one.
"""
