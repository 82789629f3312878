"""Reusable DataFrame operators: latest row per key, bounded lookups, scalars, spines, ordinals."""
