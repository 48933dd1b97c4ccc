"""Helpers for building test input and comparing results."""
