"""Readers for wide feeds and the report log."""
