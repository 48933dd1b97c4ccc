"""Reports on positions, headcount, workers and the organisation."""
