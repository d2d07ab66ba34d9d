"""Ingest, model, validate and score events from automated outreach accounts on Spark."""

__version__ = "0.1.0"
