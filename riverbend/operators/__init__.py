"""DataFrame building blocks: joins, ranking, placement, windows, prefix aggregates,
watermark classification, sliding top-N, window callbacks and routing."""
