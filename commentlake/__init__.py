"""Ingestion, cleaning, sentiment analytics and model training for viewer comments, on Apache Spark."""

__version__ = "0.1.0"
