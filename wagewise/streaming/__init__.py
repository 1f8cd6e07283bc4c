"""Structured Streaming ingestion and incremental views of extract rows."""
