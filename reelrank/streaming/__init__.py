"""Structured Streaming versions of the catalog load, enrichment merge and lookups.

Each function starts a streaming query over a folder that receives new
Parquet files and returns the ``StreamingQuery``. Progress lives in the
checkpoint location the caller passes, so a stopped query restarts where it
left off; outputs go to file sinks (exactly once) or to idempotent merges.
"""
