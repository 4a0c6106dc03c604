"""DataFrame operators: dedup, positions, keys, merges, rankings, dimensions and facts."""
