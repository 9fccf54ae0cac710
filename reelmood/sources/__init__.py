"""Data sources and sinks: input tables, the store, CSV exports and the video service."""
