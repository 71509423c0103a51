"""Column-level functions: date parsing, key cleaning and array-series helpers."""
