"""Ingestion, session analytics and recommendations for loyalty campaigns, built on PySpark."""

__version__ = "0.1.0"
