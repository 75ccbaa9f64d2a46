"""Table operators: incremental kinds, type-2 history, audits, diffs, intervals, metrics."""
