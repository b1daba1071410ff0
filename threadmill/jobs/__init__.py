"""Batch jobs that update topics, tables or watermarks. Each is safe to rerun."""
