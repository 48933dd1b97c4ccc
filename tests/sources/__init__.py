"""Tests for data sources and storage."""
