"""DataFrame operators: each takes and returns DataFrames, with day and chain as columns."""
