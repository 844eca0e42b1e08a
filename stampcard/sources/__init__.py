"""Data I/O: table definitions, file formats and table storage."""
