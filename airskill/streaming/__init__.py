"""Structured Streaming jobs that incrementally update tables as new files arrive.

Every job resumes from its checkpoint and all writes are idempotent, so a micro-batch that Spark
replays after a failure causes no data loss or duplicates.
"""
