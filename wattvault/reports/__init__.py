"""Read-only data quality reports on the catalog, the staged loads and the archive."""
