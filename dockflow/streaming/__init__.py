"""Structured Streaming jobs over the snapshot log.

Every job runs ``writeStream`` with a checkpoint, so a restart resumes at the first
unfinished micro-batch.  Batch functions are idempotent per batch id: what a batch
publishes is named by its id and overwritten if the batch is replayed, so the
at-least-once ``foreachBatch`` contract yields exactly-once tables.
"""
