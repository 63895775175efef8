"""Structured Streaming jobs: order-line ingest, daily counts, first line per pair, upserts.

Sinks are written per micro-batch with ``foreachBatch`` into a folder named by
the batch id, overwriting it: when a failed micro-batch is run again after a
restart it replaces its own earlier output, so each row lands exactly once.
"""
