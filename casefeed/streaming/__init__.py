"""Structured Streaming jobs over the report log and the tables they keep."""
