"""Batch jobs that write data. Each takes its inputs and paths as arguments and is safe to rerun."""
