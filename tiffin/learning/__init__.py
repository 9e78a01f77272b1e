"""Lightweight models that are fitted by aggregation and stored as tables."""
