"""Structured Streaming versions of the ingest, extract, dedup, upsert and refresh jobs.

Each job has a ``start_*`` function that wires a streaming DataFrame to its
sink and returns the running query, and a ``*(spark, data_dir)`` function that
runs the job once over all landed files (``availableNow``) and returns the
final table.  Progress lives in a checkpoint folder; sinks are replay-safe, so
a query restarted from its checkpoint neither loses nor repeats a micro-batch.
"""
