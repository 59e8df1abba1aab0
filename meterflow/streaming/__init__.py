"""Structured Streaming jobs: device-message ingestion and live hourly means."""
