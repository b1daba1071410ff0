"""Spark pipelines that load polled forum listings into a clean, deduplicated posts table and analyse it."""

__version__ = "0.1.0"
