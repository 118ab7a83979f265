"""Structured Streaming jobs: documents and questions read as streams from a table folder."""
