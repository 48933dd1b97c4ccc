"""Tests for the streaming jobs."""
