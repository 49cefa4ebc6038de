"""Query plan helpers for graph operators: materialization, edge partitioning, skew-safe joins."""
