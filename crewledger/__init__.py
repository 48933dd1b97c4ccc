"""Workforce data on Spark: ingests file drops and builds reports and a dimensional model with full history."""
