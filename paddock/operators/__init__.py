"""Reusable DataFrame operators: cleaning, latest versions, merges, history, layout, tables."""
