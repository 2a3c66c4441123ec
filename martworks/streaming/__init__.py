"""Streaming ingestion: land newly arrived raw files into Bronze exactly once."""

from martworks.streaming.landing import land_new_files

__all__ = ["land_new_files"]
