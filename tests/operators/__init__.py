"""Tests for the operators, mostly against brute-force reference implementations on random data."""
