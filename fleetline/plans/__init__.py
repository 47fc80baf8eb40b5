"""Whole-run plans: the star-schema refresh, publishing and incremental upkeep."""
