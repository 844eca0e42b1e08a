"""Read-only data quality checks that report problems in source files and loaded tables."""
