"""Reusable operators: skew-safe ordered scans, shared per-key summaries, ranks and ids."""
