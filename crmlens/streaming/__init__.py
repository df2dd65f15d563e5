"""Structured Streaming jobs that keep the refined layer current as rows arrive.

Each job reads arriving Parquet files of a raw fact table, joins static
tables that were built before the stream started, and writes to a sink with
a checkpoint, so a restart resumes where it stopped without losing or
repeating a source row.
"""
