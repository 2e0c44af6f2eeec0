"""Named queries over a directory of plant tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
do so under ``output``, which defaults to a new directory in shared scratch space. Input tables are
never modified: jobs that alter an archive or a staging area run on a working copy.
"""
