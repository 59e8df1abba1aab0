"""Readers for the store's documents and the raw import feeds, and the sinks
that write the Parquet store."""

from meterflow.sources.tables import Tables

__all__ = ["Tables"]
