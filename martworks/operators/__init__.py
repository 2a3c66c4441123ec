"""DataFrame operators of the lake: deduplication, quality rules, cleaners, marts and analytics."""
