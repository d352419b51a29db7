"""DataFrame operators: grouped summaries, skew-aware joins, pivots, top-k, change feeds."""
