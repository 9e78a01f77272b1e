"""Reusable, entity-agnostic DataFrame transformations."""
