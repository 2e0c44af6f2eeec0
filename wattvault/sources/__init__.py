"""Readers and writers: input tables, the staging area, the archive, CSV files and databases."""
