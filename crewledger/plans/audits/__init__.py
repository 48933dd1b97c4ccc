"""Data quality tests, source audits and deterministic sampling."""
