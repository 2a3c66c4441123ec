"""Gold layer: per-order summaries, base tables and the nine marts."""
