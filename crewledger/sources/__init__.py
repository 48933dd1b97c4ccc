"""Readers for source tables and delivered files, and storage for results."""
