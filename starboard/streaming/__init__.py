"""Structured Streaming jobs: feed landing, review upserts, running counts, request
windows and CSV ingestion.

Every job reads a folder of arriving files with a declared schema, keeps its
progress in a checkpoint, and writes each micro-batch with ``foreachBatch``
into a folder named after the micro-batch's epoch id, replacing that folder.
A micro-batch that is re-run after a failure therefore rewrites its own
output instead of adding to it, and a restart resumes from the checkpoint
without loss or duplicates.  Readers combine the epoch folders.
"""
