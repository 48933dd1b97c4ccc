"""Tests for the jobs' persisted output, validation failures and rerun behaviour."""
