"""Structured Streaming jobs: vendor and landing ingest, trade bars, continuous scoring.

Every job keeps its progress in a checkpoint location and resumes from it
after a stop. Upserting sinks use ``foreachBatch`` with the idempotent bar
merge, so a micro-batch that is replayed after a failure changes nothing a
second time.
"""
