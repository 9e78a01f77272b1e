"""Sensitivity tags, masking and lineage."""
