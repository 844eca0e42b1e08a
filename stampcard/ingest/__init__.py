"""File ingestion and incremental table updates."""
