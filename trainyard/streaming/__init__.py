"""Structured Streaming forms of the ingest, scoring and run-history jobs.

Every stream keeps its progress in a checkpoint folder and writes its output
idempotently (each micro-batch to its own folder, overwritten on replay, or
Spark's exactly-once file sink), so a stopped and restarted stream neither
loses nor repeats a row.
"""
