"""DataFrame operators: reshaping, positional alignment, numbering and increments."""
