"""Structured Streaming ingestion that keeps clean tables current."""
