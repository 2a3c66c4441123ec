"""Silver layer: typed, deduplicated and validated tables plus their quarantine."""

from martworks.operators.silver.cleaners import CLEANERS, RULES, Cleaner, read_tokens

__all__ = ["CLEANERS", "RULES", "Cleaner", "read_tokens"]
