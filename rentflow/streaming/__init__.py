"""Structured Streaming versions of the cleaning, KPI and audit jobs."""
