"""Queries behind the position tracker dashboard and the entity portal."""
