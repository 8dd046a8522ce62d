"""Structured Streaming ingestion of rating files (see :mod:`starmart.streaming.ingest`)."""

__all__ = []
