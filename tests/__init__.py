"""Tests. ``TEST_DATA_DIR`` must name the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
