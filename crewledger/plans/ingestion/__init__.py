"""Ingestion of source files into bronze tables."""
