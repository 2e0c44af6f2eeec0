"""Structured Streaming versions of the batch jobs.

Each job stores its checkpoint alongside its tables and writes micro-batches idempotently.
Restarting a job on the same directory resumes it without losing or duplicating rows.
"""
