"""Structured Streaming jobs: running counts, windows, deduplicating ingest, loads.

Every job keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so stopping and restarting it with the same folder loses
no row and counts none twice.  Results go to durable Parquet sinks written
per micro-batch by ``foreachBatch``; a batch that is replayed after a failure
overwrites its own output instead of adding to it.
"""
