"""Reusable DataFrame operators: distributed ranking, first/latest row per key, slicing."""
